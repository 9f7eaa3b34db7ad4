import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quartercast.llm.chunks import ID_TYPE
from quartercast.llm.packing import (
    _best_fit,
    assemble_sequences,
    pack_pieces,
    plan_patterns,
)
from quartercast.llm.queries import TOKENIZER_FILE, packed_sequences, get_tokenizer_path
from quartercast.llm.tokenizing import tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
)
from tests.support import assert_same_rows, table, collect_tuples

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_pieces(texts: dict, capacity: int, tokenizer_file: str = TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], ID_TYPE
        )
        for piece_idx, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_idx, start, end - start, zlib.crc32(ids[start:end])


def sequence_lengths(packed_df, capacity: int) -> list[int]:
    """Return the length of each sequence, asserting that it fits the capacity with no gaps or overlaps."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == lengths[sequence_id] and offset + length <= capacity
        lengths[sequence_id] += length
    return list(lengths.values())


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_packs_every_piece_with_at_most_one_half_empty_sequence(histogram):
    patterns = plan_patterns(histogram, 30)
    packed_counts = Counter()
    for lengths, n_repeats in patterns:
        assert sum(lengths) <= 30 and n_repeats > 0
        for length in lengths:
            packed_counts[length] += n_repeats
    assert packed_counts == histogram
    assert sum(n_repeats for lengths, n_repeats in patterns if sum(lengths) <= 15) <= 1


def test_exact_fit_patterns_use_fewer_sequences_than_best_fit():
    histogram = {51: 6, 27: 6, 26: 6, 23: 12}
    assert sorted(plan_patterns(histogram, 100)) == [
        ((27, 27, 23, 23), 3),
        ((51, 26, 23), 6),
    ]
    assert sum(n_repeats for _, n_repeats in _best_fit(histogram, 100)) == 11


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_pieces_match_reference_tokenizer(spark, name):
    texts = [*EDGE_CASE_TEXTS, " a" * 15, " a" * 16, " a" * 31, generate_text(20000, 1)]
    pieces_df = tokenize_into_pieces(
        documents(spark, texts, "piece", "ids"), get_tokenizer_path(name), 16, 2
    )
    assert_same_rows(
        pieces_df.drop("ids"), reference_pieces(dict(enumerate(texts)), 16, name)
    )


def test_skewed_lengths_and_duplicate_rows_pack_without_overlap(spark):
    rows = (
        [(n, 0, 5) for n in range(900)]
        + [(n, 1, 1 + n % 20) for n in range(300)]
        + [(None, 0, 10)] * 30
    )
    packed_df = pack_pieces(
        table(spark, rows, PIECES_SCHEMA).selectExpr(
            "*", "'x' AS rank", "'y' AS offset"
        ),
        20,
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"), [(*row, "x") for row in rows]
    )
    assert len(sequence_lengths(packed_df, 20)) == math.ceil(
        sum(row[2] for row in rows) / 20
    )


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    texts = [generate_text(n, n) for n in range(30)]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, texts), get_tokenizer_path(TOKENIZER_FILE), 32, 2
        ),
        32,
    )
    sequences = dict(collect_tuples(assemble_sequences(packed_df).drop("pieces")))
    for sequence_id, offset, ids in collect_tuples(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(table(spark, [], PIECES_SCHEMA), 8).collect() == []
    with pytest.raises(ValueError, match="3 pieces have no length"):
        pack_pieces(
            table(
                spark, [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)], PIECES_SCHEMA
            ),
            8,
        )


def test_sample_documents_pack_close_to_lower_bound(spark, data_root):
    packed_df = packed_sequences(spark, data_root / "sf0.001")
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        reference_pieces(load_sample_texts(data_root / "sf0.001"), 1024),
    )
    lengths = sequence_lengths(packed_df, 1024)
    assert len(lengths) <= 1.03 * sum(lengths) / 1024
