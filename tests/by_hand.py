"""Naive pure-Python reference implementations of the CSV parsing rules, used to verify the Spark jobs."""

from __future__ import annotations

import datetime
import math
import re

from quartercast.functions.cells import MISSING_MARKERS
from quartercast.sources.csv import EXTRACT_HEADERS

REQUIRED_HEADERS = {
    "All dwellings Price",
    "Period",
    "Period_dt",
    "Region",
    "Region code",
}


def split_csv(text: str) -> list[list[str]] | None:
    """Split CSV text into records of fields, character by character. Return None on an unterminated quote."""
    records = []
    fields = []
    field = ""
    state = "line start"
    for token in [*re.findall(r"(?s)\r\n|.", text.removeprefix("\ufeff")), "\n"]:
        if state == "quoted":
            field, state = (
                (field, "after quote") if token == '"' else (field + token, state)
            )
        elif token == '"' and state != "plain":
            field = field + '"' * (state == "after quote")
            state = "quoted"
        elif token == ",":
            fields = [*fields, field]
            field = ""
            state = "field start"
        elif token.endswith("\n"):
            if state != "line start":
                records.append([*fields, field])
            fields, field, state = [], "", "line start"
        else:
            field, state = field + token, "plain"
    return None if state == "quoted" else records


def parse_raw_records(text: str) -> list[tuple] | None:
    """Return each record's number and cells in `EXTRACT_HEADERS` order, or None if the file is invalid."""
    header, *records = split_csv(text) or [[]]
    if not REQUIRED_HEADERS <= set(header) or any(
        len(record) > len(header) for record in records
    ):
        return None
    row_dicts = (
        dict(reversed(list(zip(header, record + [""] * len(header)))))
        for record in records
    )
    return [
        (n, *(cells.get(name) or None for name in EXTRACT_HEADERS.values()))
        for n, cells in enumerate(row_dicts, 1)
    ]


def parse_priced_records(text: str) -> list[tuple] | None:
    """Return (number, date, label, name, code, price) for each priced record, or None if the file is invalid."""
    records = parse_raw_records(text)
    if records is None or not all(date(record[-1]) for record in records):
        return None
    return [
        (n, date(raw_date), clean(label), clean(name), clean(code), number(price))
        for n, label, name, code, price, *_, raw_date in records
        if number(price) is not None
    ]


def clean(cell: str | None) -> str | None:
    cell = (cell or "").strip()
    return None if cell in MISSING_MARKERS else cell


def number(cell: str | None) -> float | None:
    cell = clean(cell) or ""
    try:
        return (
            float(cell)
            if set(cell) <= set("0123456789+-.eE") and math.isfinite(float(cell))
            else None
        )
    except ValueError:
        return None


def date(cell: str | None) -> datetime.date | None:
    cell = clean(cell) or ""
    for separator in "/-.":
        parts = cell.split(separator)
        widths = [len(part) for part in parts if part.isascii() and part.isdigit()]
        if len(parts) == len(widths) == 3:
            is_iso = separator == "-" and widths == [4, 2, 2]
            if is_iso or (max(widths[:2]) <= 2 and widths[2] == 4):
                try:
                    return datetime.date(*map(int, parts if is_iso else parts[::-1]))
                except ValueError:
                    return None
    return None
