import pyarrow as pa

from quartercast.llm.runtime import BATCH_BYTES, BATCH_BYTES_SETTING, prepare_workers


def test_workers_use_small_arrow_batches_unless_overridden_in_session(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"n_bytes": [batch.nbytes]})

    def measure_max_batch_bytes() -> int:
        prepare_workers(spark)
        texts_df = spark.range(0, 1000, numPartitions=1).selectExpr(
            "repeat('x', 10000) AS text"
        )
        return (
            texts_df.mapInArrow(get_batch_sizes, "n_bytes long")
            .groupBy()
            .max()
            .first()[0]
        )

    spark.conf.set(BATCH_BYTES_SETTING, 2 * BATCH_BYTES)
    try:
        assert measure_max_batch_bytes() > 1.9 * BATCH_BYTES
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)
    assert measure_max_batch_bytes() < 1.1 * BATCH_BYTES
