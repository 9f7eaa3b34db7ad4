"""Parse and validate delivered CSV files, which may have different headers or be malformed.

Files are read from a text column in a table or from a directory. In both cases they are first split into
*records*: rows with the file key, the header ``layout``, an ``unclosed`` quote flag for the file, the ``record``
text and ``record_no`` (0 for the header). Records are then parsed into columns, and malformed files are
rejected in full.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    get,
    inline,
    left,
    length,
    lit,
    lpad,
    map_from_arrays,
    min_by,
    posexplode_outer,
    regexp_extract,
    struct,
    substring,
    transform,
    transform_values,
    try_element_at,
    when,
)

from quartercast.config import MAX_WHOLE_FILE_BYTES, SHUFFLE_PARTITIONS
from quartercast.functions.csv_text import (
    ends_inside_quotes,
    parse_header_names,
    split_fields,
    split_records,
)
from quartercast.operators.cleaning import REQUIRED_COLUMNS, FileValidationResult
from quartercast.operators.lookup import LookupTable
from quartercast.sources.csv import EXTRACT_HEADERS
from quartercast.sources.files import Folder
from quartercast.sources.large_files import assemble_records
from quartercast.workspace import materialize

# Patterns for the file and directory names that Spark's readers skip, and for the marker files its writers create.
_HIDDEN_FILE_PATTERN = re.compile(r"_[^=]*|\..*|.*\._COPYING_", re.DOTALL)
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc", re.DOTALL)
# Files with these extensions are uncompressed, so their bytes can be cast directly to a string.
_UNCOMPRESSED_EXTENSIONS = (".csv", ".CSV", ".txt", ".TXT")
# Spark's default open cost of 4 MB per file would create a task and a part file for every few dozen small files.
_FILE_OPEN_COST_BYTES = 16 << 10
_BYTES_PER_TASK = 64 << 20


def check_headers(
    files_df: DataFrame, headers: Mapping[str, str] = EXTRACT_HEADERS
) -> DataFrame:
    """Report the required headers missing from the first line of each file."""
    missing_headers = _find_missing_headers(parse_header_names("csv_text"), headers)
    return files_df.withColumn("_missing", missing_headers).select(
        "file_id",
        "file_name",
        array_join("_missing", "|").alias("missing_columns"),
        F.size("_missing").alias("n_missing"),
        (F.size("_missing") == 0).alias("header_ok"),
    )


def parse_deliveries(
    files_df: DataFrame,
    headers: Mapping[str, str] = EXTRACT_HEADERS,
    further: bool = False,
) -> FileValidationResult:
    """Parse and validate the file contents in ``csv_text``, returning untrimmed values keyed by ``file_id``.

    ``headers`` maps each output column to its CSV header. If ``further`` is set, the ``further_cells`` map column
    holds all other named columns keyed by header. These extra columns may differ between files.
    """
    return _map_records_by_header(
        _parse_records_from_text(files_df.select("file_id", "csv_text"), headers),
        "file_id",
        headers,
        further,
    )


def read_delivery_folder(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str] = EXTRACT_HEADERS,
    further: bool = False,
) -> FileValidationResult:
    """Parse a CSV file, or all files under a directory, like `parse_deliveries` but keyed by ``source_file``.

    Files up to `MAX_WHOLE_FILE_BYTES` are each read by one task, without a shuffle. Larger files are split
    across tasks by line. Every file except Spark's marker files is either read or rejected.
    """
    skipped_df, file_sizes, all_uncompressed = _inspect_input_files(spark, path)
    max_bytes = MAX_WHOLE_FILE_BYTES.of(spark)
    is_small = col("_metadata.file_size") <= max_bytes
    n_tasks = (
        sum(size + _FILE_OPEN_COST_BYTES for size in file_sizes if size <= max_bytes)
        // _BYTES_PER_TASK
        + 1
    )
    files_df = _read_whole_text_files(spark, str(path), is_small, all_uncompressed)
    records_df = _parse_records_from_text(
        files_df.coalesce(max(n_tasks, spark.sparkContext.defaultParallelism)), headers
    )

    if any(size > max_bytes for size in file_sizes):
        lines_df = spark.read.text(
            str(path), lineSep="\n", recursiveFileLookup=True
        ).filter(~is_small)
        records_df = records_df.unionByName(
            _parse_records_from_lines(lines_df, headers)
        )
    valid_df, rejected_df = _map_records_by_header(
        records_df, "source_file", headers, further
    )
    return FileValidationResult(valid_df, rejected_df.unionByName(skipped_df))


def unpack_deliveries(files_df: DataFrame, output_dir: str) -> None:
    """Write archived deliveries as files under a new directory, with paths that sort in ``file_id`` order.

    Files are grouped into one directory per 1,000 IDs, because Spark lists each top-level directory in its own task.
    On a mounted file system, tasks write the files directly. Other file systems use Spark's writer, which needs a
    partition directory to name each file and, on a mounted disk, may spawn three processes per file to set permissions.
    """
    target = Folder(files_df.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(f"{output_dir} exists already and is left as it is.")
    mounted_path = target.mounted_path()

    def write_partition(rows: Iterable[Row]) -> None:
        for id_prefix, delivery_id, content in rows:
            os.makedirs(f"{mounted_path}/shelf={id_prefix}", exist_ok=True)
            # Open without truncating, so a task retry cannot corrupt a file that an earlier attempt completed.
            fd = os.open(
                f"{mounted_path}/shelf={id_prefix}/delivery={delivery_id}.csv",
                os.O_WRONLY | os.O_CREAT,
                0o644,
            )
            with open(fd, "wb") as file:
                file.write((content or b"") + b"\n")

    file_id = col("file_id").cast("decimal(20)")
    # A minus sign sorts before digits, and encoding negative IDs as offsets from the minimum long keeps them in order.
    digits = lpad(
        when(file_id < 0, file_id - lit(-(2**63))).otherwise(file_id).cast("string"),
        19,
        "0",
    )
    sortable_id = concat(when(file_id < 0, "-").otherwise(""), digits)
    output_df = files_df.select(
        left(sortable_id, length(sortable_id) - 3).alias("shelf"),
        sortable_id.alias("delivery"),
        "csv_text",
    )
    output_df = output_df.repartition(
        SHUFFLE_PARTITIONS.of(files_df.sparkSession), "delivery"
    )
    if mounted_path:
        os.makedirs(mounted_path)
        output_df.withColumn(
            "csv_text", col("csv_text").cast("binary")
        ).foreachPartition(write_partition)
    else:
        output_df.write.partitionBy("shelf", "delivery").text(output_dir)


def parse_unpacked_file_id(source_file: Column | str) -> Column:
    """Parse the ``file_id`` from the path of a file written by `unpack_deliveries`."""
    sortable_id = regexp_extract(source_file, r"/delivery=(-?[0-9]+)(\.csv|/[^/]*)$", 1)
    return when(
        sortable_id.startswith("-"), lit(-(2**63)) - sortable_id.cast("long")
    ).otherwise(sortable_id.cast("long"))


def _read_whole_text_files(
    spark: SparkSession, path: str, file_filter: Column, all_uncompressed: bool
) -> DataFrame:
    """Read each file matching ``file_filter`` into one row with ``source_file`` and ``csv_text``.

    Spark's text reader adds milliseconds of setup per file, so it is only used for files that may be compressed.
    """
    is_uncompressed = substring("_metadata.file_name", -4, 4).isin(
        *_UNCOMPRESSED_EXTENSIONS
    )
    uncompressed_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True
    ).filter(file_filter & is_uncompressed)
    files_df = uncompressed_df.select(
        "_metadata.file_path", col("content").cast("string")
    )
    if not all_uncompressed:
        other_files_df = spark.read.text(
            path, wholetext=True, recursiveFileLookup=True
        ).filter(file_filter & ~is_uncompressed)
        files_df = files_df.union(other_files_df.select("_metadata.file_path", "value"))
    return files_df.toDF("source_file", "csv_text")


def _inspect_input_files(
    spark: SparkSession, path: str
) -> tuple[DataFrame, list[int], bool]:
    """Return skipped files with a ``reason``, the other files' sizes, and whether those are all known to be uncompressed."""
    folder = Folder(spark, path)
    skipped_files = []
    file_sizes = []
    all_uncompressed = True
    depth = folder.depth()
    for file_path, size in folder.files():
        *parents, file_name = file_path.split("/")
        is_hidden = any(
            map(_HIDDEN_FILE_PATTERN.fullmatch, [*parents[depth + 1 :], file_name])
        )
        if size and not is_hidden:
            file_sizes.append(size)
            all_uncompressed &= file_name.endswith(_UNCOMPRESSED_EXTENSIONS)
        elif not _MARKER_FILE_PATTERN.fullmatch(file_name):
            skipped_files.append(
                {
                    "source_file": file_path,
                    "reason": "hidden by its name" if is_hidden else "empty file",
                }
            )
    skipped_array = from_json(
        lit(json.dumps(skipped_files)),
        "array<struct<source_file: string, reason: string>>",
    )
    return (
        spark.range(1, numPartitions=1).select(inline(skipped_array)),
        file_sizes,
        all_uncompressed,
    )


def _map_records_by_header(
    records_df: DataFrame, file_key: str, headers: Mapping[str, str], further: bool
) -> FileValidationResult:
    """Map each record's fields to columns by header name.

    A file is rejected if it is empty, lacks a required header, has an unclosed quote or has a record with more
    fields than its header. Short records are padded with nulls.
    """
    fields, layout = col("_fields"), col("layout")
    rejection_reason = (
        when(col("unclosed"), "unclosed quote")
        .when(layout["blank"], "empty file")
        .when(
            layout["missing"] != "", concat(lit("missing columns: "), layout["missing"])
        )
        .when(
            F.size(fields) > layout["width"],
            format_string("surplus fields in record %d", "record_no"),
        )
    )

    def get_field(position: Column) -> Column:
        return when(get(fields, position) != "", get(fields, position))

    columns = [get_field(layout["position"][name]).alias(name) for name in headers]
    if further:
        columns.append(
            transform_values(
                layout["further"], lambda _, position: get_field(position)
            ).alias("further_cells")
        )
    fields_df = records_df.withColumn("_fields", split_fields(col("record")))
    parsed_df = materialize(
        fields_df.select(
            file_key, "record_no", *columns, rejection_reason.alias("_problem")
        )
    )

    errors_by_file = parsed_df.filter(col("_problem").isNotNull()).groupBy(file_key)
    rejected_lookup = LookupTable(
        errors_by_file.agg(min_by("_problem", "record_no").alias("reason")), [file_key]
    )
    data_df = parsed_df.filter(col("record_no") > 0).drop("_problem")
    return FileValidationResult(
        rejected_lookup.join(data_df, "left_anti", spread_by=["record_no"]),
        rejected_lookup.table,
    )


def _find_missing_headers(header_names: Column, headers: Mapping[str, str]) -> Column:
    return array_except(
        lit(sorted(headers[column] for column in REQUIRED_COLUMNS)), header_names
    )


def _add_header_layout(
    df: DataFrame, header_record: Column, headers: Mapping[str, str]
) -> DataFrame:
    """Add a ``layout`` struct: field count, missing headers, and positions of expected (-1 if absent) and extra columns."""
    header_names = col("_names")
    extra_headers = array_except(header_names, lit(["", *headers.values()]))
    extra_positions = map_from_arrays(
        extra_headers,
        transform(
            extra_headers, lambda header: array_position(header_names, header) - 1
        ),
    )
    positions = (
        (array_position(header_names, header) - 1).cast("int").alias(name)
        for name, header in headers.items()
    )
    layout = struct(
        F.size(header_names).alias("width"),
        array_join(_find_missing_headers(header_names, headers), ", ").alias("missing"),
        struct(*positions).alias("position"),
        extra_positions.cast("map<string, int>").alias("further"),
        header_record.isNull().alias("blank"),
    )
    with_names_df = df.withColumn(
        "_names", split_fields(coalesce(header_record, lit("")))
    )
    return with_names_df.withColumn("layout", layout).drop("_names")


def _parse_records_from_text(
    files_df: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Split ``csv_text`` into one row per record. An empty file still yields record 0 so that it can be rejected."""
    split_df = files_df.withColumn("_records", split_records("csv_text")).drop(
        "csv_text"
    )
    return (
        _add_header_layout(split_df, get("_records", 0), headers)
        .withColumn("unclosed", ends_inside_quotes(try_element_at("_records", lit(-1))))
        .select("*", posexplode_outer("_records").alias("record_no", "record"))
        .withColumn("record_no", coalesce("record_no", lit(0)).cast("long"))
        .drop("_records")
    )


def _parse_records_from_lines(
    lines_df: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    records_df, files_df = assemble_records(lines_df)
    is_header = col("record_no") == 0
    layouts_df = _add_header_layout(
        files_df.join(records_df.filter(is_header), "source_file", "left"),
        col("record"),
        headers,
    )
    layout_lookup = LookupTable(
        layouts_df.select("source_file", "layout", "unclosed"), ["source_file"]
    )
    data_df = layout_lookup.join(
        records_df.filter(~is_header), "inner", spread_by=["record_no"]
    )
    return data_df.unionByName(
        layout_lookup.table.withColumn("record_no", lit(0)), allowMissingColumns=True
    )
