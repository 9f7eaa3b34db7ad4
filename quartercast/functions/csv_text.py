"""Parse CSV text stored in a column.

Spark's CSV reader applies one column order to every file in a scan and silently repairs malformed records.
Input files have differing headers and must be rejected when malformed, so they are parsed with regexes instead.
All quantifiers are possessive, which keeps matching linear and avoids stack overflows for fields of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED}'
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!")){_UNQUOTED}'
_BEFORE_RECORD = r"(?:\A\ufeff)?+(?:\r?\n)*+"


def split_records(text: Column | str) -> Column:
    """Split file contents into records, dropping the byte-order mark, empty lines and line terminators.

    After an unterminated quote, all remaining text becomes part of the last record.
    """
    return regexp_extract_all(
        text, lit(rf"\G{_BEFORE_RECORD}(?!\z)({_FIELD}(?:,{_FIELD})*+)"), 1
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    fields = regexp_extract_all(concat(lit(","), record), lit(rf"\G,({_FIELD})"), 1)
    return when(record.contains('"'), transform(fields, _unquote_field)).otherwise(
        split(record, ",")
    )


def ends_inside_quotes(record: Column) -> Column:
    """Check whether the text ends in an unterminated quoted field. It must start at a field boundary."""
    return record.contains('"') & ~record.rlike(
        rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
    )


def parse_header_names(text: Column | str) -> Column:
    """Parse column names from the first non-empty line, splitting on unquoted commas. Later lines are ignored."""
    header_line = regexp_extract(
        text, rf"\A{_BEFORE_RECORD}((?:[^\r\n]++|\r(?!\n))*+)", 1
    )
    names = regexp_extract_all(
        concat(lit(","), header_line), lit(r'\G,((?:[^,"]++|"[^"]*+"?+)*+)'), 1
    )
    return transform(names, lambda name: regexp_replace(name, r'(?s)\A"(.*)"\z', "$1"))


def _unquote_field(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes. Text after the closing quote is kept as is."""
    quoted_pattern = rf'(?s)\A"({_INSIDE_QUOTES})"(.*)'
    unescaped = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'),
        concat(unescaped, regexp_extract(field, quoted_pattern, 2)),
    ).otherwise(field)
