"""Corpus operators configured with production settings, each run over a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from quartercast.llm.bpe import BytePairCodec
from quartercast.llm.chunks import ID_TYPE
from quartercast.llm.jaccard import cluster_near_duplicates
from quartercast.llm.language_model import train_ngram_model
from quartercast.llm.licences import scan_licences
from quartercast.llm.packing import pack_pieces
from quartercast.llm.repeats import remove_repeated_bytes
from quartercast.llm.search import build_index, quantise
from quartercast.llm.secret_scan import RULES, scan_secrets
from quartercast.llm.tokenizing import tokenize_into_pieces
from quartercast.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from quartercast.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2

# Brute-force equivalent of `nearest_vectors` in DuckDB SQL.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner-product neighbours of every 100th embedding, with components quantised to 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 1024).alias("vector")
    )
    return build_index(vectors).top_k(vectors.filter(col("vec_id") % 100 == 0), 10)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, END_ID).drop("ids"),
        SEQUENCE_TOKENS,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and locate its toxic spans, with a third of the labels held out for testing."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    model = fit_toxicity(
        docs,
        read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .filter(~is_held_out),
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "spans"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the matching passages."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the documents, and with a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(10) == 0
    model = train_ngram_model(docs.filter(~is_held_out))
    train_tokens = lit(model.totals.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's plaintext findings, and list the spans of all findings, including encoded ones."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter(plaintext_findings, lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_findings = F.filter(
        "findings", lambda finding: size(finding["layers"]) == 0
    )
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings(rule.kind) for rule in RULES),
        sha2(format_spans(plaintext_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 400-byte substrings, and hash the remaining bytes."""
    deduplicated = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and hashes of the token ids and decoded text."""
    codec = BytePairCodec(spark, get_tokenizer_path(RANKS_FILE, tokenizer_dir))
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("both")
    )
    return encoded.select("doc_id", "both.*").select(
        "doc_id",
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (word 5-grams, Jaccard threshold 0.8)."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def _assign_fold(n_folds: int) -> Column:
    """Assign documents to folds by the CRC32 of their id, so the split is stable and reproducible in other tools."""
    return crc32(col("doc_id").cast("string")) % n_folds
