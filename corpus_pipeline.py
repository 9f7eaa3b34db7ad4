"""Clean, deduplicate and pack raw documents into training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory containing ``documents.parquet`` and ``labels.parquet``. Each stage consumes the output
of the previous one, and all but the last preserve the documents schema. Null text passes through as null and is
packed as empty text, exact duplicates are dropped by the near-duplicate stage, and empty input yields empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from quartercast.llm.jaccard import deduplicate_by_similarity
from quartercast.llm.packing import pack_pieces
from quartercast.llm.queries import (
    END_ID,
    SEQUENCE_TOKENS,
    TOKENIZER_FILE,
    get_tokenizer_path,
)
from quartercast.llm.repeats import remove_repeated_text
from quartercast.llm.runtime import lasting_table, scratch_tables
from quartercast.llm.secret_scan import redact_secrets
from quartercast.llm.tokenizing import tokenize_into_pieces
from quartercast.llm.toxicity import drop_toxic, fit_toxicity
from quartercast.session import start_session
from quartercast.sources.tables import read_table
from quartercast.workspace import materialize

PASSAGE_WORDS = 51


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    return drop_toxic(
        docs, fit_toxicity(read_table(spark, sf_dir, "documents"), labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return deduplicate_by_similarity(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or more than 50 words. Documents left empty are kept."""
    return _recompute_n_chars(remove_repeated_text(docs, min_words=PASSAGE_WORDS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plaintext and encoded credentials with a placeholder."""
    return _recompute_n_chars(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a packed sequence."""
    return pack_pieces(
        tokenize_into_pieces(
            docs, get_tokenizer_path(TOKENIZER_FILE), SEQUENCE_TOKENS, END_ID
        ),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark):
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return lasting_table(final_stage(spark, docs, sf_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(start_session(), arguments.tables).write.parquet(arguments.output)
