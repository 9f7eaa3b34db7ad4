import hashlib
import itertools
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartercast.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from quartercast.llm.queries import repeated_passages
from quartercast.llm.repeats import remove_repeated_bytes, remove_repeated_text
from quartercast.llm.windows import Window
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    load_sample_texts,
)
from tests.support import assert_same_rows, table


def brute_force_remove_repeats(texts, window_size):
    """Yield each text's removed spans and remaining bytes, finding duplicates by counting every window."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    for text in texts:
        remove_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                remove_mask[i : i + window_size] = True
        spans = (
            np.flatnonzero(np.diff(remove_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield [{"start": start, "end": end} for start, end in spans], bytes(
            itertools.compress(text, ~remove_mask)
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 12))
def test_suffix_array_and_lcp_match_naive_sort(symbols, n_repeats):
    symbols = symbols * n_repeats + [0]
    text = np.array(symbols, np.int16)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    predecessors, lcp = compute_permuted_lcp(text, suffix_array)
    for prev_start, start in itertools.pairwise(suffix_array):
        assert predecessors[start] == prev_start
        assert lcp[start] == len(
            os.path.commonprefix([symbols[prev_start:], symbols[start:]])
        )


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 1500], ids=["one_shard", "crowded_anchors"]
)
def test_removed_bytes_match_brute_force(spark, shard_bytes):
    passage = generate_text(30, 1)
    line = generate_text(4, 2)
    min_length_text = "0123456789abcdefghijklmnopqrstuvwxyzABCD"
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(9, 100 + n)} {passage} {generate_text(9, 200 + n)}"
            for n in range(45)
        ),
        *(
            f"{generate_text(6, 300 + n)} {line} {generate_text(6, 400 + n)}"
            for n in range(45)
        ),
        *[generate_text(20, 3)] * 3,
        f"<{min_length_text}>",
        f"[{min_length_text}]",
        f"({min_length_text[::-1][:39]})",
        f"|{min_length_text[::-1][:39]}|",
        "z" * 41,
        "y" * 40,
        "ab" * 3000,
        generate_text(12, 4) + "#" + generate_text(12, 4),
        generate_text(12000, 5),
    ]
    docs_df = documents(spark, texts, "key", "found", "spans", "kept")
    rows = index_by_id(
        remove_repeated_bytes(docs_df, min_bytes=40, shard_bytes=shard_bytes)
    )
    assert [(rows[n]["spans"], rows[n]["kept"]) for n in range(len(texts))] == list(
        brute_force_remove_repeats(texts, 40)
    )


def extract_windows(data: bytes, window: Window) -> dict[int, bytes]:
    """Map each start offset to the shortest substring that meets the window's byte or word threshold."""
    min_words_pattern = re.compile(rb"\s*(?:\S+\s+){%d}\S" % (window.n_words - 1))
    windows_by_start = {}
    for start in range(len(data)):
        candidate = data[start : start + window.n_bytes]
        if match := min_words_pattern.match(candidate):
            windows_by_start[start] = match[0]
        elif len(candidate) == window.n_bytes:
            windows_by_start[start] = candidate
    return windows_by_start


def brute_force_remove_passages(texts: list[bytes], window: Window):
    """Yield each text's remaining bytes, counting every substring that meets a threshold, up to ``window.n_bytes``."""

    def iter_passage_slices(text):
        for start, shortest in extract_windows(text, window).items():
            for end in range(
                start + len(shortest), min(start + window.n_bytes, len(text)) + 1
            ):
                yield slice(start, end)

    counts = Counter(
        text[passage] for text in texts for passage in iter_passage_slices(text)
    )
    for text in texts:
        keep_mask = np.ones(len(text), bool)
        for passage in iter_passage_slices(text):
            if counts[text[passage]] > 1:
                keep_mask[passage] = False
        yield bytes(itertools.compress(text, keep_mask))


@settings(deadline=None)
@given(
    st.text("ab \n", max_size=40),
    st.text("ab \n", max_size=9),
    st.integers(1, 20),
    st.integers(1, 6),
)
def test_equal_windows_have_equal_anchors_in_any_context(
    passage, separator, n_bytes, n_words
):
    text = f"{passage}{separator}{passage}".encode()
    window = Window(n_bytes, n_words)
    data = np.frombuffer(text, np.uint8)
    expected = extract_windows(text, window)
    lengths = window.lengths(data)
    assert {
        i: text[i : i + n] for i, n in enumerate(lengths) if i + n <= len(text)
    } == expected
    for anchor in (
        window.first_anchor(),
        window.anchor_after(window.first_anchor()),
        window,
    ):
        _, anchors = window.anchors(data, lengths, anchor)
        assert len(
            {(substring, anchors[start]) for start, substring in expected.items()}
        ) == len(set(expected.values()))


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 1500], ids=["one_shard", "crowded_anchors"]
)
def test_removal_by_word_or_byte_threshold_matches_brute_force(spark, shard_bytes):
    window = Window(60, 9)
    short_words = "a b c d e f g h i"
    texts = [
        *(f"{left}{short_words}{right}" for left, right in ("<>", "[]")),
        *(f"{left}j k l m n o p q{right}" for left, right in ("<>", "[]")),
        *(
            f"{generate_text(9, 100 + n)} {generate_text(30, 1)} {generate_text(9, 200 + n)}"
            for n in range(45)
        ),
        *(
            f"{generate_text(6, 300 + n)} {generate_text(7, 2)} {generate_text(6, 400 + n)}"
            for n in range(45)
        ),
        *(
            "z" * 61,
            "y" * 60,
            "x " * 9,
            "w " * 10,
            " " * 200,
            "ab " * 2000,
            "",
            generate_text(3000, 5),
        ),
    ]
    texts = [text.encode("ascii", "ignore") for text in texts]
    expected = [
        remaining.decode() for remaining in brute_force_remove_passages(texts, window)
    ]
    assert expected[:3] == ["<>", "[]", "<j k l m n o p q>"]

    docs_df = documents(spark, [*map(bytes.decode, texts), None])
    result_df = remove_repeated_text(
        docs_df, window.n_bytes, shard_bytes, min_words=window.n_words
    )
    assert_same_rows(result_df, list(enumerate([*expected, None])))


def test_removal_preserves_valid_utf8_and_extra_columns(spark):
    shared = "0123456789"
    rows = [
        (1, f"aé{shared}é"),
        (1, f"bũ{shared}è"),
        (None, f"{shared}!"),
        (2, None),
        (3, "abcde"),
        (4, "fghij"),
    ]
    rows += [(5, "abcdefghij"), (6, "the same row"), (6, "the same row")]
    docs_df = table(spark, rows, DOCS_SCHEMA).selectExpr("*", "7 AS key", "8 AS Found")
    expected_texts = ["a", "b", "!", None, "abcde", "fghij", "abcdefghij", "", ""]
    expected = [(doc_id, text, 7, 8) for (doc_id, _), text in zip(rows, expected_texts)]
    assert_same_rows(remove_repeated_text(docs_df, min_bytes=10), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0


def test_sample_documents_match_brute_force(spark, data_root):
    texts = load_sample_texts(data_root / "sf0.001")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, text), (spans, remaining) in zip(
            texts.items(), brute_force_remove_repeats(texts.values(), 400)
        )
    ]
    assert_same_rows(repeated_passages(spark, data_root / "sf0.001"), expected)
