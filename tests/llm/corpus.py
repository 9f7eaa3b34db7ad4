"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "x",
    "Café ÜBER naïve 東京 🙂🙂 İstanbul",
    "no\u00a0break \u00a0 em\u2003 \u3000wide \u0085next\u2028line \x1c\x1f \x00nul",
    "it's  they'll   we'VE ''s\n\n\nend  ",
    "<|endoftext|> 12345 3.14 a1b2",
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate random words of two or three syllables, with occasional line breaks."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pé qui ro su ta vö wi".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 1, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, texts, *extra_columns: str) -> DataFrame:
    """Create a DataFrame of texts with IDs from 0, adding ``extra_columns`` to test for name collisions."""
    docs_df = table(spark, list(enumerate(texts)), DOCS_SCHEMA).coalesce(2)
    return docs_df.withColumns({name: lit(f"own {name}") for name in extra_columns})


def index_by_id(df: DataFrame) -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def load_sample_texts(data_dir) -> dict[int, str]:
    columns = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))
