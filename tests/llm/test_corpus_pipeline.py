import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.test_toxicity import LABELS_SCHEMA
from tests.support import arrow_table, table, collect_tuples

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, key string"


def make_document_rows(texts) -> list[tuple]:
    return [(doc_id, text, None, "hot", None, "own", "own") for doc_id, text in texts]


def write_tables(output_dir, texts, labels) -> str:
    pq.write_table(
        arrow_table(make_document_rows(texts), SCHEMA), output_dir / "documents.parquet"
    )
    pq.write_table(arrow_table(labels, LABELS_SCHEMA), output_dir / "labels.parquet")
    return str(output_dir)


def test_removes_repeated_short_word_passages_only_above_fifty_words(spark):
    over_limit = " ".join(f"a{n}" for n in range(51))
    at_limit = " ".join(f"b{n}" for n in range(50))
    texts = [f"<{over_limit}>", f"[{over_limit}]", f"<{at_limit}>", f"[{at_limit}]"]
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, table(spark, make_document_rows(enumerate(texts)), SCHEMA), ""
    )
    assert sorted(collect_tuples(result_df.select("doc_id", "text"))) == list(
        enumerate(["<>", "[]", *texts[2:]])
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).collect() == []
