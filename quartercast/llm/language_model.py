"""An interpolated n-gram language model that stores its counts in a log-frequency Bloom filter.

Texts are tokenised on ASCII whitespace, with A-Z lowercased and an end token appended. All training texts are
counted. Tasks pre-aggregate their n-gram counts and send one packed array to each shard, so a frequent n-gram
costs only one entry per slice of text and does not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length, pmod, xxhash64

from quartercast.config import SHUFFLE_PARTITIONS
from quartercast.llm.arrays import (
    RaggedArray,
    EncodedWords,
    chain,
    run_offsets,
    slice_by_bytes,
)
from quartercast.llm.count_filter import (
    SHARD_SCHEMA,
    CountFilter,
    QuantisationScheme,
    build_shard,
    is_unigram,
    get_shard_ids,
)
from quartercast.llm.runtime import (
    SLICE_BYTES,
    lasting_table,
    prepare_workers,
    scratch_tables,
    make_struct_array,
    make_text_udf,
)
from quartercast.workspace import (
    intermediate_tables,
    materialize_bucketed,
    materialize_with_metrics,
)

MAX_BROADCAST_BYTES = 128 << 20

_END_TOKEN = np.uint64(1)
_COUNT_BATCH_BYTES = 4 << 20
_MERGE_BUFFER_SIZE = 32 << 20
_PROBE_BATCH_SIZE = 1 << 17
_TASKS_PER_PARTITION = 4
_PROBE_PASSES = 4
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class NgramSettings:
    """Model settings. ``mixture`` weights bigrams, trigrams and so on against the next lower order.

    Unigrams use additive smoothing with ``pseudo_count``, and all out-of-vocabulary words share one entry. One
    shard is created per ``text_bytes_per_shard`` of training text.
    """

    mixture: tuple[float, ...] = (0.1, 0.1)
    pseudo_count: float = 0.1
    quantisation: QuantisationScheme = QuantisationScheme()
    text_bytes_per_shard: int = 4 << 20


@dataclass(frozen=True)
class TokenTotals:
    """The exact and quantised training token counts, and the vocabulary size."""

    n_tokens: int
    quantised_tokens: float
    n_distinct: int


@dataclass(frozen=True)
class NgramModel:
    """A trained model, stored as materialized filter shards totalling ``n_bytes``."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    totals: TokenTotals
    settings: NgramSettings

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities of the full text for each row.

        ``score`` uses the full model, while ``base_score`` uses only smoothed exact unigram counts. The filter is
        broadcast if it fits in ``max_broadcast_bytes``. Otherwise lookups are shuffled to the shards, with the same
        result.

        A null text is treated as empty and has only an end token. Duplicate rows get the same scores, ids may be
        null, and other columns are ignored.
        """
        docs = docs.select("doc_id", "text")
        scored = (
            self._by_broadcast(docs)
            if self.n_bytes <= max_broadcast_bytes
            else self._by_shuffle(docs)
        )
        return scored.select("doc_id", "scores.*")

    def _by_broadcast(self, docs: DataFrame) -> DataFrame:
        settings, totals = self.settings, self.totals
        count_filter = CountFilter(
            self.shards.toArrow(), self.n_shards, settings.quantisation
        )
        filter_bc = docs.sparkSession.sparkContext.broadcast(count_filter)

        def score_texts(column: pa.Array) -> pa.Array:
            ngrams = _Ngrams(column, settings)
            unigrams = ngrams.keys[is_unigram(ngrams.keys)]
            return ngrams.scores(
                filter_bc.value.exact_counts(unigrams),
                filter_bc.value.levels(ngrams.keys),
                totals,
            )

        return docs.select(
            "doc_id", make_text_udf(score_texts, _SCORES_SCHEMA)("text").alias("scores")
        )

    def _by_shuffle(self, docs: DataFrame) -> DataFrame:
        """Score blocks of texts by shuffling their distinct keys to the shards and the counts back to the blocks.

        The keys are several times larger than their texts, so blocks are processed in a few passes. Each pass
        materializes its scores and frees its shuffle data before the next one starts. The shards are bucketed up
        front so that no pass has to shuffle them.
        """
        settings = self.settings
        totals = self.totals
        n_shards = self.n_shards

        def build_requests(block: pa.Table) -> pa.Table:
            keys = _Ngrams(block["text"], settings).keys
            requests = pa.Table.from_batches(
                [_group_by_shard(keys, n_shards, keys=keys)]
            )
            return requests.append_column(
                "block", pa.repeat(block["block"][0], len(requests))
            )

        def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
            return _look_up_counts(
                requests, CountFilter(shard, n_shards, settings.quantisation)
            )

        def score(block: pa.Table, results: pa.Table) -> pa.Table:
            results = results.sort_by("shard")
            exact_counts = RaggedArray.from_binary(results["exact"], np.int64).values
            levels = RaggedArray.from_binary(results["levels"], np.int16).values
            scores = _Ngrams(block["text"], settings).scores(
                exact_counts, levels, totals
            )
            return pa.table({"doc_id": block["doc_id"], "scores": scores})

        def get_blocks(pass_id: int):
            with_block_ids = docs.select(
                "*", pmod(xxhash64("doc_id", "text"), lit(n_blocks)).alias("block")
            )
            return with_block_ids.filter(col("block") % n_passes == pass_id).groupBy(
                "block"
            )

        def run_pass(pass_id: int, shards: DataFrame) -> DataFrame:
            with scratch_tables(docs.sparkSession):
                requests = get_blocks(pass_id).applyInArrow(
                    build_requests, "shard long, keys binary, block long"
                )
                cogrouped = requests.groupBy("shard").cogroup(shards.groupBy("shard"))
                results = cogrouped.applyInArrow(
                    probe_shard, "block long, shard long, exact binary, levels binary"
                )
                return lasting_table(
                    get_blocks(pass_id)
                    .cogroup(results.groupBy("block"))
                    .applyInArrow(score, schema)
                )

        n_blocks = _estimate_text_bytes(docs) // SLICE_BYTES + 1
        n_passes = min(n_blocks, _PROBE_PASSES)
        schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, scores struct<{_SCORES_SCHEMA}>"
        with scratch_tables(docs.sparkSession):
            n_buckets = min(n_shards, SHUFFLE_PARTITIONS.of(docs.sparkSession))
            shards = materialize_bucketed(self.shards, "shard", n_buckets)
            pass_results = [run_pass(pass_id, shards) for pass_id in range(n_passes)]
        return reduce(lambda acc, df: acc.union(df), pass_results)


def train_ngram_model(
    docs: DataFrame, settings: NgramSettings = NgramSettings()
) -> NgramModel:
    """Train a model on the ``text`` column. Nulls are treated as empty, and duplicate rows are counted each time.

    An empty table produces a model with an empty vocabulary.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select("text")
    n_shards = _estimate_text_bytes(texts) // settings.text_bytes_per_shard + 1

    def build(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield build_shard(
            group_key[0].as_py(), *_aggregate_counts(batches), settings.quantisation
        )

    counts = texts.mapInArrow(
        partial(_count, settings, n_shards), "shard long, keys binary, counts binary"
    )
    # Shards are equally sized, so round-robin assignment balances the tasks better than hash partitioning.
    n_tasks = min(
        n_shards, _TASKS_PER_PARTITION * SHUFFLE_PARTITIONS.of(docs.sparkSession)
    )
    partitioned = counts.withColumn(
        "task", (col("shard") % n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")
    # Keep the shards, but release the shuffled counts to free up space for scoring.
    with scratch_tables(docs.sparkSession), intermediate_tables(keep=True):
        shards, metrics = materialize_with_metrics(
            partitioned.groupBy("shard", "task").applyInArrow(build, SHARD_SCHEMA),
            n_tokens=F.sum("n_tokens"),
            quantised_tokens=F.sum("quantised_tokens"),
            n_distinct=F.sum(expr("octet_length(words) div 8")),
            n_bytes=F.sum(octet_length("bits") + 2 * octet_length("words")),
        )
    metrics = {name: value or 0 for name, value in metrics.items()}
    return NgramModel(
        shards, n_shards, metrics.pop("n_bytes"), TokenTotals(**metrics), settings
    )


class _Ngrams:
    """Extracts the distinct lookup ``keys`` of a batch of texts and scores the texts from the lookup results."""

    def __init__(self, column: pa.Array, settings: NgramSettings) -> None:
        self._settings = settings
        self._tokens = _tokens(column)
        keys_by_order = np.array(_ngram_keys(self._tokens, settings))
        # Mask n-grams that extend into the previous text: their keys depend on row order, which shuffles can change.
        keys_by_order[
            self._tokens.places() < np.arange(len(keys_by_order))[:, None] - 1
        ] = _END_TOKEN
        self._by_order = keys_by_order

    @cached_property
    def keys(self) -> np.ndarray:
        keys = np.sort(self._by_order, axis=None)
        return keys[run_offsets(keys)[:-1]]

    def scores(
        self, exact: np.ndarray, levels: np.ndarray, totals: TokenTotals
    ) -> pa.Array:
        """Score each text from the ``exact`` counts of the unigrams in `keys` and the ``levels`` of all keys."""
        keys, inverse = np.unique(self._by_order.ravel(), return_inverse=True)
        inverse = inverse.reshape(self._by_order.shape)
        tokens = self._tokens
        settings = self._settings
        exact = exact[np.cumsum(is_unigram(keys))[inverse[0]] - 1]
        smoothing = settings.pseudo_count * (totals.n_distinct + 1)
        lower_order, *higher_orders = settings.quantisation.estimates(levels[inverse])
        prob = (lower_order + settings.pseudo_count) / (
            totals.quantised_tokens + smoothing
        )
        positions = tokens.places()
        for min_position, (counts, weight) in enumerate(
            zip(higher_orders, settings.mixture)
        ):
            context_counts = np.roll(lower_order, 1) * (positions >= min_position)
            # Cap each n-gram's count at those of its prefix and suffix to correct most of the filter's false positives.
            lower_order = np.minimum(counts, np.minimum(lower_order, context_counts))
            interpolated = (
                weight * lower_order / np.maximum(context_counts, 1)
                + (1 - weight) * prob
            )
            prob = np.where(context_counts > 0, interpolated, prob)
        return make_struct_array(
            n_tokens=tokens.lengths,
            n_known=tokens.sums(exact > 0).astype(np.int64),
            base_score=tokens.sums(
                np.log10(
                    (exact + settings.pseudo_count) / (totals.n_tokens + smoothing)
                )
            ),
            score=tokens.sums(np.log10(prob)),
        )


def _estimate_text_bytes(docs: DataFrame) -> int:
    """Estimate the total text size in bytes, adding a per-row overhead so empty texts are distributed too."""
    return docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 0


def _tokens(column: pa.Array) -> RaggedArray:
    words = EncodedWords.of(RaggedArray.from_binary(pc.ascii_lower(column))).hashes()
    keys = np.insert(words.values | np.uint64(1), words.offsets[1:], _END_TOKEN)
    return RaggedArray(keys, words.offsets + np.arange(len(words) + 1))


def _ngram_keys(tokens: RaggedArray, settings: NgramSettings) -> list[np.ndarray]:
    """Return the key of the n-gram ending at each token, as one array per n-gram order.

    The previous text's end token doubles as the start token. N-grams that extend further back are invalid, and
    callers must exclude them.
    """
    keys = [tokens.values]
    for _ in settings.mixture:
        keys.append(chain(np.roll(keys[-1], 1), tokens.values) & ~np.uint64(1))
    return keys


def _count(
    settings: NgramSettings, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _COUNT_BATCH_BYTES):
            tokens = _tokens(batch["text"][row_slice])
            positions = tokens.places()
            ngrams = [
                keys[positions >= n_context - 1]
                for n_context, keys in enumerate(_ngram_keys(tokens, settings))
            ]
            keys, counts = np.unique(np.concatenate(ngrams), return_counts=True)
            yield _group_by_shard(
                keys, n_shards, keys=keys, counts=counts.astype(np.uint32)
            )


def _group_by_shard(
    sorted_keys: np.ndarray, n_shards: int, /, **arrays: np.ndarray
) -> pa.RecordBatch:
    """Return one row per non-empty shard, containing that shard's slice of each array."""
    shard_ids = get_shard_ids(sorted_keys, n_shards)
    shard_offsets = run_offsets(shard_ids)
    columns = {
        name: RaggedArray(values, shard_offsets).split_bytes().to_binary()
        for name, values in arrays.items()
    }
    return pa.record_batch({"shard": shard_ids[shard_offsets[:-1]], **columns})


def _look_up_counts(requests: pa.Table, shard: CountFilter) -> pa.Table:
    """Return the ``exact`` unigram counts and the ``levels`` of all keys for each block's request to a shard."""
    request_keys = RaggedArray.from_binary(requests["keys"], np.uint64).join_bytes()
    # Deduplicate first: every block requests the frequent keys, which need more level probes as the corpus grows.
    keys, inverse = np.unique(request_keys.values, return_inverse=True)
    levels = np.concatenate(
        [
            shard.levels(chunk)
            for chunk in np.array_split(keys, len(keys) // _PROBE_BATCH_SIZE + 1)
        ]
    )
    rows = RaggedArray(levels[inverse], request_keys.offsets)
    indices = np.flatnonzero(is_unigram(request_keys.values))
    counts = RaggedArray(
        shard.exact_counts(keys)[inverse[indices]],
        np.searchsorted(indices, request_keys.offsets),
    )
    results = requests.select(["block", "shard"])
    return results.append_column("exact", counts.to_binary()).append_column(
        "levels", rows.to_binary()
    )


def _aggregate_counts(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's sorted distinct keys and total counts. Memory scales with distinct keys, not map tasks."""
    keys, counts, buffered_bytes = [], [], 0
    for batch in batches:
        keys.append(
            RaggedArray.from_binary(batch["keys"], np.uint64).join_bytes().values
        )
        counts.append(
            RaggedArray.from_binary(batch["counts"], np.uint32).join_bytes().values
        )
        buffered_bytes += batch.nbytes
        if buffered_bytes > _MERGE_BUFFER_SIZE:
            merged_keys, merged_counts = _merge_counts(keys, counts)
            keys = [merged_keys]
            counts = [merged_counts]
            buffered_bytes = 0
    return _merge_counts(keys, counts)


def _merge_counts(
    keys: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key. Keys sort much faster on their own, so count each entry once, then add the remainder."""
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    sorted_keys = np.sort(keys)
    runs = run_offsets(sorted_keys)
    repeated = np.flatnonzero(counts > 1)
    distinct_keys = sorted_keys[runs[:-1]]
    totals = np.diff(runs)
    np.add.at(
        totals,
        np.searchsorted(distinct_keys, keys[repeated]),
        counts[repeated].astype(np.int64) - 1,
    )
    return distinct_keys, totals
