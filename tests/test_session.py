import pytest

from quartercast.session import run_concurrently, default_settings
from tests.support import settings


def test_default_settings_preserve_session_config_and_are_unset_on_exit(spark):
    config_keys = ["spark.sql.files.maxRecordsPerFile", "spark.sql.pivotMaxValues"]
    with settings(spark, {config_keys[0]: "5"}):
        with default_settings(spark, dict.fromkeys(config_keys, "7")):
            assert [spark.conf.get(key) for key in config_keys] == ["5", "7"]
        assert [spark.conf.get(key, None) for key in config_keys] == ["5", None]


def test_run_concurrently_preserves_result_order_and_job_tags(spark):
    sc = spark.sparkContext
    sc.addJobTag("nightly")
    try:
        assert run_concurrently(
            spark, spark.range(3).count, lambda: set(sc.getJobTags())
        ) == [3, {"nightly"}]
    finally:
        sc.removeJobTag("nightly")


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
