"""Write CSV output and read CSV files that share a common header."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quartercast.sources.files import Folder

# Maps each column name to its header in the source extracts.
EXTRACT_HEADERS = {
    "period_label": "Period",
    "region_name": "Region",
    "region_code": "Region code",
    "all_price": "All dwellings Price",
    "all_advance": "All dwellings average advance",
    "all_income": "All dwellings average recorded income of borrowers",
    "period_dt": "Period_dt",
}
SEGMENT_HEADERS = {
    "new_price": "New dwellings Price",
    "resale_price": "Resold dwellings Price",
    "first_buyer_price": "First-time buyers Price",
}
# Headers for outputs that follow the naming of the source extracts.
SOURCE_HEADERS = {**EXTRACT_HEADERS, "price": "Price", "segment": "Segment"}

# Escape quotes by doubling them, as in RFC 4180, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable, so cap the size of each part file, which a single task has to read.
_MAX_PART_ROWS = 250_000
# Matches file names that do not start with "part-", "_" or ".".
_NON_SPARK_FILES_GLOB = "{[!p_.]*,p,p[!a]*,pa,pa[!r]*,par,par[!t]*,part,part[!-]*}"


def read_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV files that share a header, with all columns as strings. A header mismatch raises an error.

    ``multiline`` allows line breaks in quoted fields. Disabling it lets Spark split a large file across tasks.
    """
    return spark.read.options(**_CSV_OPTIONS).csv(
        str(path), multiLine=multiline, enforceSchema=False
    )


def write_csv(
    df: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Write CSV part files with headers and ISO dates, overwriting previous output, and read them back.

    If ``df`` is sorted, the part file names follow the sort order. ``headers`` maps column names to CSV headers.
    """
    renamed_df = df.toDF(*((headers or {}).get(name, name) for name in df.columns))
    _overwrite_output(renamed_df, path)
    return read_written_csv(df.sparkSession, path, renamed_df.schema).toDF(*df.columns)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `write_csv`, preserving the original values."""
    # Use a null marker that matches no value, so unquoted empty fields are null and quoted ones stay empty strings.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(str(path), multiLine=True, lineSep="\n")


def write_extract(df: DataFrame, path: str) -> None:
    """Write the extract columns of ``df`` in the source extract format, so a forecast run can read them."""
    headers = {**EXTRACT_HEADERS, **SEGMENT_HEADERS}
    extract_df = df.select(
        *(
            col(name).alias(header)
            for name, header in headers.items()
            if name in df.columns
        )
    )
    _overwrite_output(extract_df, path, dateFormat="dd/MM/yyyy", nullValue="[x]")


def _overwrite_output(df: DataFrame, path: str, **options: str) -> None:
    """Write CSV to ``path``. Overwrite mode clears the whole path, so fail if it holds anything but previous output."""
    folder = Folder(df.sparkSession, path)
    if folder.is_file() or folder.matching(_NON_SPARK_FILES_GLOB):
        raise FileExistsError(
            f"{path} holds something other than an earlier output and is left as it is."
        )
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS, **options, maxRecordsPerFile=_MAX_PART_ROWS
    ).csv(folder.path)
