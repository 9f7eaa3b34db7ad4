import numpy as np
import pyarrow as pa
import pytest

from quartercast.llm.arrays import RaggedArray, gram_hashes
from quartercast.llm.fingerprints import Syncmers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import table, collect_tuples

SYNCMERS = Syncmers()


def measure_pairs(spark, pairs, metric_fn):
    pairs_df = table(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n int, text string, other string",
    ).coalesce(1)
    result_df = pairs_df.select(
        "n", metric_fn(SYNCMERS.fingerprint("text"), SYNCMERS.fingerprint("other"))
    )
    return [value for _, value in sorted(collect_tuples(result_df))]


def test_anchors_are_kmers_with_minimum_smer_at_either_end():
    texts = RaggedArray.from_binary(
        pa.array(
            [generate_text(60, 1), "", "too short", "a" * 40, generate_text(60, 2)]
        )
    )
    expected = []
    for row in range(len(texts)):
        for start in range(len(texts[row]) - 31):
            smer_hashes = gram_hashes(texts[row][start : start + 32], 6).astype(
                np.uint32
            )[:27]
            if smer_hashes.min() in (smer_hashes[0], smer_hashes[-1]):
                expected.append(texts.offsets[row] + start)
    assert SYNCMERS.positions(texts).tolist() == expected


def test_anchor_gaps_are_bounded():
    gaps = np.diff(
        SYNCMERS.positions(RaggedArray.from_binary(pa.array([generate_text(20000, 1)])))
    )
    assert gaps.max() <= SYNCMERS.k - SYNCMERS.s
    assert gaps.mean() == pytest.approx(27 / 2, rel=0.05)


def test_similarity_approximates_fraction_of_shared_text(spark):
    a, b, c, d = (generate_text(20000, seed) for seed in range(4))
    pairs = [
        (a + b + c, a + b + d),
        (a + b, b + a),
        (a, replace_random_words(a, 200, 0)),
        (a, b),
        (a, None),
        ("short", "other"),
    ]
    assert measure_pairs(spark, pairs, SYNCMERS.likeness) == pytest.approx(
        [2 / 3, 1, 0.94, 0, 0, 0], abs=0.02
    )


def test_identical_texts_have_similarity_one(spark):
    pairs = [
        (None, ""),
        *(
            (text, text)
            for text in [*EDGE_CASE_TEXTS, "ab" * 5000, generate_text(300, 1)]
        ),
    ]
    assert measure_pairs(spark, pairs, SYNCMERS.likeness) == [1] * len(pairs)
    assert documents(spark, []).select(SYNCMERS.fingerprint("text")).collect() == []


def test_fingerprint_is_independent_of_adjacent_rows(spark):
    texts = [
        generate_text(50, 1),
        *EDGE_CASE_TEXTS,
        generate_text(9, 2),
        generate_text(50, 1),
        *reversed(EDGE_CASE_TEXTS),
    ]
    fingerprints = set(
        collect_tuples(
            documents(spark, texts, "fingerprint").select(
                "text", SYNCMERS.fingerprint("text")
            )
        )
    )
    assert len(fingerprints) == len(set(texts))


def test_shared_passages_are_located_in_both_texts(spark):
    passage = generate_text(100, 1)
    text = f"{generate_text(40, 2)} {passage} {generate_text(40, 3)}"
    other = f"{generate_text(7, 4)} {passage}"
    (match,), unrelated_matches = measure_pairs(
        spark, [(text, other), (text, generate_text(99, 5))], SYNCMERS.shared_passages
    )
    start, other_start, length = match.values()
    assert (
        text.encode()[start : start + length]
        == other.encode()[other_start : other_start + length]
    )
    assert length >= len(passage.encode()) - 2 * (SYNCMERS.k - SYNCMERS.s)
