import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quartercast.llm.arrays import RaggedArray
from quartercast.llm.count_filter import (
    CountFilter,
    QuantisationScheme,
    build_shard,
    is_unigram,
)
from quartercast.llm.language_model import (
    NgramSettings,
    _look_up_counts,
    _group_by_shard,
    _merge_counts,
    _Ngrams,
    train_ngram_model,
)
from quartercast.llm.queries import language_model_scores
from quartercast.llm.runtime import lasting_table
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    load_sample_texts,
)
from tests.support import assert_same_rows, plan_of, table

END = None


def tokenize(text) -> list:
    return [*(text or "").encode().lower().split(), END]


def brute_force_scores(train_texts, texts: dict):
    """Compute reference scores by applying the model's n-gram interpolation to plain counters."""
    scheme, counts = QuantisationScheme(), Counter()
    for text in train_texts:
        padded = [END, *tokenize(text)]
        counts.update(
            tuple(padded[i - n : i + 1])
            for i in range(1, len(padded))
            for n in range(min(i, 2) + 1)
        )
    estimates = scheme.estimates(scheme.levels(list(counts.values())))
    quantised_counts = Counter(dict(zip(counts, estimates)))
    unigrams = [ngram for ngram in counts if len(ngram) == 1]
    exact_total, total = (
        sum(counter[unigram] for unigram in unigrams) + 0.1 * (len(unigrams) + 1)
        for counter in (counts, quantised_counts)
    )
    for doc_id, text in texts.items():
        padded, score = [END, *tokenize(text)], 0.0
        for i in range(1, len(padded)):
            probability = (quantised_counts[padded[i],] + 0.1) / total
            for ngram in (
                tuple(padded[i - n : i + 1]) for n in range(1, min(i, 2) + 1)
            ):
                if quantised_counts[ngram[:-1]]:
                    probability = (
                        0.1 * quantised_counts[ngram] / quantised_counts[ngram[:-1]]
                        + 0.9 * probability
                    )
            score += math.log10(probability)
        token_counts = [counts[token,] for token in padded[1:]]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((c + 0.1) / exact_total) for c in token_counts
        ), score


def test_count_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    scheme = QuantisationScheme()
    keys = np.sort(rng.integers(0, 1 << 64, 50_000, np.uint64))
    counts = rng.zipf(1.6, 50_000)
    count_filter = CountFilter(
        pa.Table.from_batches([build_shard(0, keys, counts, scheme)]), 1, scheme
    )
    levels = count_filter.levels(keys)
    assert (levels >= scheme.levels(counts)).all()
    assert (levels > scheme.levels(counts)).mean() < 0.08
    assert (
        count_filter.levels(rng.integers(0, 1 << 64, 50_000, np.uint64)) > 0
    ).mean() < 0.004
    assert np.abs(
        np.log(scheme.estimates(scheme.levels(counts)) / counts)
    ).max() < math.log(1.25)
    assert (count_filter.exact_counts(keys) == counts * is_unigram(keys)).all()


def test_block_lookup_keys_are_independent_of_row_order():
    texts = ["a b", "c d", None, "e f"]
    forward_keys, reversed_keys = (
        _Ngrams(pa.array(rows), NgramSettings()).keys for rows in (texts, texts[::-1])
    )
    assert forward_keys.tolist() == reversed_keys.tolist()


def test_key_extraction_and_count_merging_avoid_argsort(monkeypatch):
    for name in ("argsort", "unique"):
        monkeypatch.setattr(np, name, None)
    assert len(_Ngrams(pa.array(["a a a"]), NgramSettings()).keys) == 2 + 3 + 3
    keys = [np.array(part, np.uint64) for part in ([2, 9, 2**63], [1, 9, 2**63])]
    counts = [
        np.array(part, np.uint32) for part in ([1, 2**32 - 1, 1], [7, 2**32 - 1, 1])
    ]
    assert [merged.tolist() for merged in _merge_counts(keys, counts)] == [
        [1, 2, 9, 2**63],
        [7, 1, 2**33 - 2, 2],
    ]


def test_shard_probes_each_key_once_and_returns_exact_counts_only_for_unigrams(
    monkeypatch,
):
    scheme = QuantisationScheme(entry_hashes=30, rung_hashes=30)
    probed_keys = []
    original_levels = CountFilter.levels
    shard = build_shard(
        0, np.array([2, 3, 4, 5], np.uint64), np.array([1, 8, 2, 3]), scheme
    )
    blocks = [np.array(keys, np.uint64) for keys in ([2, 3, 5], [2, 4], [3, 6, 7])]
    requests = pa.Table.from_batches(
        [_group_by_shard(keys, 1, keys=keys) for keys in blocks]
    )
    monkeypatch.setattr(
        CountFilter,
        "levels",
        lambda self, keys: probed_keys.extend(keys) or original_levels(self, keys),
    )

    count_filter = CountFilter(pa.Table.from_batches([shard]), 1, scheme)
    responses = _look_up_counts(
        requests.append_column("block", pa.array([0, 1, 2])), count_filter
    ).to_pydict()
    assert probed_keys == [2, 3, 4, 5, 6, 7]
    assert [np.frombuffer(row, np.int16).tolist() for row in responses["levels"]] == [
        [1, 5, 3],
        [1, 2],
        [5, 0, 0],
    ]
    assert [np.frombuffer(row, np.int64).tolist() for row in responses["exact"]] == [
        [8, 3],
        [],
        [8, 0],
    ]


@pytest.mark.parametrize("length", [3, 300])
def test_byte_split_round_trips_short_and_long_key_rows(length):
    keys = RaggedArray(
        np.arange(2 * length, dtype=np.uint64) ** 7,
        np.array([0, length, length, 2 * length]),
    )
    packed = keys.split_bytes()
    assert packed[2].tobytes() == b"".join(
        keys[2].tobytes()[byte::8] for byte in range(8)
    )
    assert packed.join_bytes().values.tolist() == keys.values.tolist()


def test_broadcast_and_shuffle_lookups_match_brute_force(spark, monkeypatch):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(40, 1)] * 30,
        *(generate_text(200, n) for n in range(40)),
        "a b " * 500,
    ]
    texts = dict(
        enumerate(
            [*train_texts[:12], "a b a c", "never seen", generate_text(20000, 99)]
        )
    ) | {None: "A B"}
    low_error_scheme = QuantisationScheme(entry_hashes=30, rung_hashes=30)
    model = train_ngram_model(
        documents(spark, train_texts),
        NgramSettings(quantisation=low_error_scheme, text_bytes_per_shard=9000),
    )
    docs_df = table(spark, [*texts.items()] * 2, DOCS_SCHEMA).selectExpr(
        "*", "1 AS scores", "2 AS block"
    )
    expected = list(brute_force_scores(train_texts, texts)) * 2
    assert model.n_shards > 1
    assert_same_rows(model.score(docs_df), expected)
    assert_same_rows(model.score(docs_df, max_broadcast_bytes=0), expected)
    monkeypatch.setattr("quartercast.llm.language_model.SLICE_BYTES", 30_000)
    assert_same_rows(model.score(docs_df, max_broadcast_bytes=0), expected)


def test_scoring_passes_do_not_shuffle_count_filter(spark, monkeypatch):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(200, n) for n in range(20))]
    plans = []
    model = train_ngram_model(
        documents(spark, texts), NgramSettings(text_bytes_per_shard=9000)
    )
    docs_df = table(
        spark,
        [*enumerate(texts), (None, None), (None, "a b"), (1, "same id")] * 2,
        DOCS_SCHEMA,
    )

    def capture_plan_and_materialise(df):
        plans.append(plan_of(df))
        return lasting_table(df)

    monkeypatch.setattr("quartercast.llm.language_model.SLICE_BYTES", 40_000)
    monkeypatch.setattr(
        "quartercast.llm.language_model.lasting_table", capture_plan_and_materialise
    )
    assert_same_rows(
        model.score(docs_df, max_broadcast_bytes=0), model.score(docs_df), tolerance=0
    )
    # Only the lookup requests are shuffled by shard.
    assert [plan.count("Exchange hashpartitioning(shard") for plan in plans] == [1, 1]
    assert not [
        entry.name for entry in spark.catalog.listTables() if not entry.isTemporary
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, -1])
def test_singleton_bigrams_trigrams_and_contexts_contribute_to_score(
    spark, max_broadcast_bytes
):
    model = train_ngram_model(documents(spark, ["a b c"]))
    rows = index_by_id(
        model.score(documents(spark, ["a b c", "c b a"]), max_broadcast_bytes)
    )
    unigram_prob = 1.1 / 4.5
    bigram_prob = 0.1 + 0.9 * unigram_prob
    trigram_prob = 0.1 + 0.9 * bigram_prob
    assert rows[0]["score"] == pytest.approx(math.log10(bigram_prob * trigram_prob**3))
    assert rows[1]["score"] == pytest.approx(4 * math.log10(0.9 * unigram_prob))


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, -1])
def test_empty_training_corpus_leaves_all_tokens_out_of_vocabulary(
    spark, max_broadcast_bytes
):
    model = train_ngram_model(documents(spark, []))
    assert_same_rows(
        model.score(documents(spark, ["a b"]), max_broadcast_bytes),
        [(0, 3, 0, 0.0, 0.0)],
    )
    assert model.score(documents(spark, []), max_broadcast_bytes).collect() == []


def test_sample_baseline_scores_are_exact_and_model_outperforms_them(spark, data_root):
    texts = load_sample_texts(data_root / "sf0.01")
    train_texts = [
        text for doc_id, text in texts.items() if zlib.crc32(str(doc_id).encode()) % 10
    ]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    rows = index_by_id(language_model_scores(spark, data_root / "sf0.01"))
    total = counts.total()
    for doc_id, text in texts.items():
        token_counts = np.array([counts[token] for token in tokenize(text)])
        baseline = pytest.approx(
            np.log10((token_counts + 0.1) / (total + 0.1 * (len(counts) + 1))).sum()
        )
        assert list(rows[doc_id].values())[2:6] == [
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
            baseline,
        ]
    assert (
        sum(
            row["score"] - row["base_score"] for row in rows.values() if row["held_out"]
        )
        > 0
    )
