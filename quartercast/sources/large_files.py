"""Record boundary detection for CSV files that are too large for one task.

Spark splits files at line boundaries, but a quoted field may span lines, so whether a split starts inside
quotes depends on all preceding text. Each split is therefore parsed speculatively for both initial quote
states. One summary row per split is then used to resolve its actual state and record offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    isnotnull,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)

from quartercast.functions.csv_text import ends_inside_quotes
from quartercast.operators.lookup import LookupTable
from quartercast.workspace import materialize

_SPLIT_KEYS = ("source_file", "split_start")
# Maps each candidate state's column suffix to whether it starts inside quotes.
_INITIAL_QUOTE_STATES = {"from_outside": False, "from_inside": True}
_BYTE_ORDER_MARK_BYTES = 3


def assemble_records(text_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assemble CSV records from an LF-delimited text scan, and return them with a per-file status DataFrame.

    Records have ``source_file``, a zero-based ``record_no`` and ``record``. Status rows have ``source_file`` and
    ``unclosed``. A record with an unclosed quote is dropped, since it may span most of its file.
    """
    lines = materialize(_compute_candidate_quote_states(text_df))
    splits = LookupTable(_resolve_split_quote_states(lines), _SPLIT_KEYS)
    line = col("line")
    ends_in_quotes = _select_by_quote_state("open")
    keep_carriage_return = ends_in_quotes | col("line_id").eqNullSafe(
        col("unfinished_line")
    )
    fragments = (
        splits.join(lines, "inner", spread_by=["line_id"])
        .withColumn(
            "record_no", col("earlier_records") + _select_by_quote_state("before")
        )
        .withColumn(
            "line",
            when(keep_carriage_return, line).otherwise(_strip_carriage_return(line)),
        )
        .filter(
            (ends_in_quotes | (line != ""))
            & ~col("record_no").eqNullSafe(col("unclosed_record"))
        )
    )

    is_multiline = ends_in_quotes | _select_by_quote_state("was_open")
    sorted_lines = sort_array(collect_list(struct("split_start", "line_id", "line")))[
        "line"
    ]
    multiline = (
        fragments.filter(is_multiline)
        .groupBy("source_file", "record_no")
        .agg(array_join(sorted_lines, "\n"))
    )
    records = (
        fragments.filter(~is_multiline)
        .select("source_file", "record_no", line.alias("record"))
        .union(multiline)
    )
    return (
        records,
        splits.table.select(
            "source_file", isnotnull("unclosed_record").alias("unclosed")
        ).distinct(),
    )


def _compute_candidate_quote_states(text_df: DataFrame) -> DataFrame:
    """Compute each line's quote state and record offset for both initial states of its split.

    ``was_open_*`` and ``open_*`` indicate whether the line starts and ends inside quotes. ``before_*`` counts
    the records completed earlier in the split.
    """
    text = _strip_carriage_return(col("value"))
    lines = text_df.select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_size").alias("file_bytes"),
        monotonically_increasing_id().alias("line_id"),
        col("value").alias("line"),
        ends_inside_quotes(text).alias("open_from_outside"),
        ends_inside_quotes(concat(lit('"'), text)).alias("open_from_inside"),
    )
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line_id")
    columns = {}
    for suffix, starts_in_quotes in _INITIAL_QUOTE_STATES.items():
        ends_record = (~col(f"open_{suffix}") & ~col("line").isin("", "\r")).cast("int")
        columns[f"was_open_{suffix}"] = lag(f"open_{suffix}", 1, starts_in_quotes).over(
            split_window
        )
        columns[f"ends_{suffix}"] = ends_record
        columns[f"before_{suffix}"] = (
            F.sum(ends_record).over(_cumulative_window(split_window)) - ends_record
        )
    return _propagate_quote_state(lines, split_window).withColumns(columns)


def _resolve_split_quote_states(lines: DataFrame) -> DataFrame:
    """Resolve each split's initial quote state (``starts_open``) and record offset (``earlier_records``).

    Also identify the file's last record if it has an unclosed quote, and its last line if it has no line feed.
    """
    summaries = lines.groupBy(*_SPLIT_KEYS, "file_bytes").agg(
        F.max("line_id").alias("last_line"),
        F.sum(octet_length("line") + 1).alias("bytes"),
        *(
            max_by(f"open_{suffix}", "line_id").alias(f"open_{suffix}")
            for suffix in _INITIAL_QUOTE_STATES
        ),
        *(
            F.sum(f"ends_{suffix}").alias(f"records_{suffix}")
            for suffix in _INITIAL_QUOTE_STATES
        ),
    )
    file_window = Window.partitionBy("source_file")
    ordered_window = file_window.orderBy("split_start")
    n_records = _select_by_quote_state("records")
    ends_in_quotes = max_by("open_from_outside", "split_start").over(file_window)
    last_line = max_by("last_line", "split_start").over(file_window)
    lacks_trailing_lf = (col("file_bytes") - F.sum("bytes").over(file_window) + 1).isin(
        0, _BYTE_ORDER_MARK_BYTES
    )
    return (
        _propagate_quote_state(summaries, ordered_window)
        .withColumn(
            "starts_open", lag("open_from_outside", 1, False).over(ordered_window)
        )
        .select(
            *_SPLIT_KEYS,
            "starts_open",
            (
                F.sum(n_records).over(_cumulative_window(ordered_window)) - n_records
            ).alias("earlier_records"),
            when(ends_in_quotes, F.sum(n_records).over(file_window)).alias(
                "unclosed_record"
            ),
            when(lacks_trailing_lf, last_line).alias("unfinished_line"),
        )
    )


def _propagate_quote_state(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert the independent ending quote states of text segments (lines or splits) into cumulative states.

    A segment either resets the state to a fixed value, preserves it, or toggles it. The cumulative state
    therefore depends only on the most recent reset and the number of toggles since.
    """
    from_outside = col("open_from_outside")
    from_inside = col("open_from_inside")
    flipped = col("_flipped")
    running_window = _cumulative_window(window)
    base_state = last(
        when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    )
    states = {
        f"open_{suffix}": coalesce("_anchor", lit(start)) != flipped
        for suffix, start in _INITIAL_QUOTE_STATES.items()
    }
    return (
        segments.withColumn(
            "_flipped",
            count_if(from_outside & ~from_inside).over(running_window) % 2 == 1,
        )
        .withColumn("_anchor", base_state.over(running_window))
        .withColumns(states)
        .drop("_flipped", "_anchor")
    )


def _select_by_quote_state(prefix: str) -> Column:
    return when(col("starts_open"), col(f"{prefix}_from_inside")).otherwise(
        col(f"{prefix}_from_outside")
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
