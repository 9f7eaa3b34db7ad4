import itertools
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from quartercast.llm.arrays import RaggedArray
from quartercast.llm.crf import forward_backward
from quartercast.llm.queries import toxicity_scores
from quartercast.llm.toxicity import (
    SampleLimits,
    _draw_sample,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows, table

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic placeholder words used instead of real insults.
INSULTS = ["grobnik", "zwarg", "plorx"]


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(80, seed).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    duplicated_text = f"{insulting(0)} bystander {insulting(1)}"
    texts = [
        *map(insulting, range(60)),
        *(replace_random_words(duplicated_text, 1, n) for n in range(90)),
    ]
    texts += [*(generate_text(80, 1000 + n) for n in range(200)), *EDGE_CASE_TEXTS]
    labels = [(n, int(n < 150)) for n in range(len(texts))] + [
        (0, 0),
        (200, None),
        (None, 1),
        (9999, 1),
    ]
    return fit_toxicity(
        documents(spark, texts, "toxic", "draw"), table(spark, labels, LABELS_SCHEMA)
    )


def test_marginals_match_brute_force_enumeration():
    emissions = RaggedArray(
        np.random.default_rng(0).normal(0, 2, 13), np.array([0, 0, 1, 8, 8, 13])
    )
    expected, expected_pairs = [], 0
    for row in range(len(emissions)):
        label_sequences = np.array(
            list(itertools.product([0, 1], repeat=len(emissions[row])))
        )
        pair_counts = (label_sequences[:, 1:] * label_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(label_sequences @ emissions[row] + 1.3 * pair_counts)
        expected += list(weights @ label_sequences / weights.sum())
        expected_pairs += weights @ pair_counts / weights.sum()
    assert forward_backward(emissions, 1.3) == (
        pytest.approx(expected),
        pytest.approx(expected_pairs),
    )


def test_span_offsets_match_toxic_words(spark, model):
    texts = [
        f"Çà 🙂 “Grobnik” {generate_text(30, 7)} zwarg, PLORX! {generate_text(5, 8)}",
        f"{generate_text(30000, 9)} {'plorx ba ' * 40}",
    ]
    rows = index_by_id(score_toxicity(documents(spark, texts, "score", "found"), model))
    assert [texts[0][span["start"] : span["end"]] for span in rows[0]["spans"]] == [
        "Grobnik",
        "zwarg, PLORX",
    ]
    assert len(rows[1]["spans"]) == 40
    assert min(row["score"] for row in rows.values()) >= 0.7


def test_drop_toxic_keeps_edge_cases_and_benign_words_from_toxic_duplicates(
    spark, model
):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30000, 3),
        f"bystander {generate_text(20, 4)} bystander",
    ]
    filtered_df = drop_toxic(
        documents(spark, [*clean_texts, insulting(500)], "score"), model
    )
    assert_same_rows(
        filtered_df, [(n, text, "own score") for n, text in enumerate(clean_texts)]
    )


def test_learns_multi_word_phrases_from_span_labels(spark):
    prefixes = [generate_text(10, n) for n in range(60)]
    texts = [
        f"{prefix} {'utter zwarg' if n % 2 else 'utter'} {generate_text(10, 99 + n)}"
        for n, prefix in enumerate(prefixes)
    ]
    spans = [
        [{"start": len(prefix) + 1, "end": len(prefix) + 12}] * (n % 2)
        for n, prefix in enumerate(prefixes)
    ]
    schema = f"{LABELS_SCHEMA}, spans array<struct<start: bigint, end: bigint>>"
    span_model = fit_toxicity(
        documents(spark, texts),
        table(spark, [(n, n % 2, spans[n]) for n in range(60)], schema),
    )
    rows = index_by_id(
        score_toxicity(
            documents(spark, ["péba utter zwarg loki", "péba utter loki"]), span_model
        )
    )
    assert [rows[0]["spans"], rows[1]["spans"]] == [[{"start": 5, "end": 16}], []]


def test_sample_respects_row_and_byte_limits(spark):
    labels_df = table(spark, [(n, n % 2) for n in range(100)], LABELS_SCHEMA)
    sample, class_counts = _draw_sample(
        documents(spark, ["ab", "c" * 30] * 50),
        labels_df,
        SampleLimits(rows=9, text_bytes=100),
    )
    assert sorted(sample["toxic"].to_pylist()) == [False] * 9 + [True] * 3
    assert class_counts.tolist() == [50, 50]


def test_model_fitted_without_labels_flags_no_documents(spark):
    untrained_model = fit_toxicity(
        documents(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert (
        drop_toxic(documents(spark, [insulting(1), None]), untrained_model).count() == 2
    )
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []


def test_holdout_precision_and_recall_meet_thresholds(spark, data_root):
    rows = index_by_id(toxicity_scores(spark, data_root / "sf0.1"))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    labels = pq.read_table(data_root / "sf0.1/labels.parquet").to_pylist()
    outcomes = [
        (row["toxic"], rows[row["doc_id"]]["predicted"])
        for row in labels
        if rows[row["doc_id"]]["held_out"]
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.97 * (true_positives + outcomes.count((0, 1)))
