"""Edge-case rows to add to the sample tables. All of them are synthetic, including the corrupted text."""

from __future__ import annotations

import datetime
import itertools
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import quarter

FIRST_ID = 10**12
EDGE_CASE_NAMES = [
    "",
    " padded ",
    'say "hi", \\ then\r\nleave\r',
    "#1",
    "Z\ufb01",
    "Z\U0001f3e0",
    "e\u0301",
    "\u00e9",
]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(7)
    rows_by_table = {
        "price_history": _history(rng),
        "price_extract": _make_extract_rows(rng),
        "extract_files": _make_delivery_rows(),
        "price_revisions": _make_revision_rows(rng),
        "mortgage_completions": _make_completion_rows(rng),
        "area_register": _make_area_rows(),
        "issued_forecasts": _make_issued_forecast_rows(rng),
        "report_requests": _add_row_ids(
            (name,) for name in [None, *EDGE_CASE_NAMES, "three", *["Hot"] * 200]
        ),
        "candidate_models": [
            ("a_twin_of_last_quarter", 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0)
        ],
        "orders": _make_order_rows(),
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in rows], table.schema
        )
        table = pa.concat_tables([table, edge_case_table])
        pq.write_table(
            table.take(rng.sample(range(len(table)), len(table))),
            target_dir / f"{name}.parquet",
        )


def _add_row_ids(rows) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, FIRST_ID)]


def _make_timestamp(day: datetime.date, microseconds: int = 0) -> datetime.datetime:
    return datetime.datetime.combine(day, datetime.time()) + datetime.timedelta(
        microseconds=microseconds
    )


def _history(rng: random.Random) -> list[tuple]:
    series = {
        "three": [1.0, 2.0, 3.0],
        "four": [10.0, 20.0, 30.0, 40.0],
        "zero ends it": [5.0, 10.0, 0.0, 30.0, 40.0],
        "zero blocks it": [-0.0, 20.0, 30.0, 40.0],
        "constant": [0.1] * 14,
        "negative": [-100.0 - 7 * t for t in range(12)],
        "holes": [
            1.0,
            None,
            3.0,
            math.nan,
            math.inf,
            6.0,
            -math.inf,
            8.0,
            9.0,
            11.0,
            12.0,
            15.0,
        ],
        "no price": [None, math.nan],
        None: [7.0] * 150,
        **{
            name: [rng.uniform(1e5, 3e5) for _ in range(10)] for name in EDGE_CASE_NAMES
        },
    }
    rows = [
        (quarter(t % 16), None, name, None, price)
        for name in series
        for t, price in enumerate(series[name])
    ]
    for _ in range(1200):
        day = quarter(rng.choice([3, 3, 3, 15, 15, *range(16)])) + datetime.timedelta(
            rng.choice([0, 0, 0, 45])
        )
        rows.append(
            (
                day,
                "",
                "Hot",
                "H",
                rng.choice([0.0, *[float(rng.randrange(200_000, 210_000))] * 30]),
            )
        )
    rows += [
        (datetime.date(1900, 2, 3), None, "long gap", None, 5.0),
        (quarter(0), None, "long gap", None, 9.0),
    ]
    linked_names = [f"link {n}" for n in rng.sample(range(40), 40)]
    rows += [
        (quarter(0), None, name, f"L{n + offset}", None)
        for n, name in enumerate(linked_names)
        for offset in (0, 1)
    ]
    rows += [(quarter(0), None, f"twin {n}", "SHARED", None) for n in range(200)]
    return _add_row_ids(rows)


def _make_extract_rows(rng: random.Random) -> list[tuple]:
    numbers = [
        "1e3",
        "+5.",
        "-.5",
        "007",
        "0",
        "1e999",
        "1e-999",
        "0x10",
        "\u0661\u0662",
        "1 2",
        "\u3000 8\x85",
        ".",
    ]
    dates = ["1/4/2024", "29.02.2024", "2024-12-31", "\u200301-1-2019\n", "31/12/1999"]
    rows = []
    for number, raw_date, name in zip(
        numbers * 6, itertools.cycle(dates), itertools.cycle(EDGE_CASE_NAMES)
    ):
        rows.append(
            (
                " odd.csv ",
                "2024 q2",
                name,
                "X",
                number,
                "9" * 30,
                "5",
                number,
                None,
                "x",
                'a\n"b"',
                raw_date,
            )
        )
    invalid_dates = [
        "29/02/2023",
        "1/4-2024",
        "2024-1-1",
        "01/10/25",
        "04/13/2024",
        "01/01/0000",
        "1/1/2024x",
        None,
    ]
    for n, raw_date in enumerate(invalid_dates):
        rows += [
            (f"bad {n}", None, "A", "A1", "1", *[None] * 6, cell)
            for cell in ["01/01/2040", *[raw_date] * (n + 1)]
        ]
    for _ in range(900):
        raw_date = quarter(rng.randrange(16)).strftime("%d/%m/%Y")
        rows.append(
            (
                "big.csv",
                "2021 Q1",
                "Hot",
                "H",
                str(rng.randrange(200_000, 210_000)),
                *["7"] * 5,
                None,
                raw_date,
            )
        )
    return _add_row_ids(rows)


def _make_delivery_rows() -> list[tuple]:
    header = "Period,Region,Region code,All dwellings Price,Period_dt"
    record = "2024 Q1,A,A1,5,01/01/2024"
    deliveries = [
        ("emptied", 1, f"{header}\n{record}"),
        ("emptied", 200, f"\ufeff\r\n\n{header}\r\n"),
        ("kept", 1, f'"Period"{header[6:]},"a,b"\n{record}'),
        ("kept", 200, f"{header}\n2024 Q1,A,A1,6,never"),
        ("tied", 5, f"{header}\n{record}\n{record}"),
        ("tied", 5, f"{header}\n{record}"),
        ("blank", 5, "\n\n"),
        ("spaced", 5, header.replace(",", ", ")),
    ]
    return _add_row_ids(
        (name, _make_timestamp(quarter(20) + datetime.timedelta(day_offset)), text)
        for name, day_offset, text in deliveries
    )


def _make_revision_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for name, quarters, count in [
        ("Hot", [9, 9, 9, 9, 10, 11, 13], 700),
        ("new", range(8, 16), 30),
        (None, [9], 3),
    ]:
        for _ in range(count):
            published_at = _make_timestamp(
                quarter(rng.randrange(12, 19)), rng.randrange(3)
            )
            received_at = published_at + datetime.timedelta(rng.choice([0, 400]))
            price = rng.choice(
                [None, math.nan, math.inf, 0.0, *[float(rng.randrange(100, 130))] * 8]
            )
            day = quarter(rng.choice(quarters)) + datetime.timedelta(rng.randrange(80))
            rows.append(
                (name, day, price, rng.random() < 0.2, published_at, received_at)
            )
    rows.append(
        (
            "four",
            quarter(3),
            1.0,
            True,
            _make_timestamp(quarter(14)),
            _make_timestamp(quarter(14)),
        )
    )
    rows.append(
        (
            "four",
            quarter(3),
            2.0,
            False,
            _make_timestamp(quarter(13)),
            _make_timestamp(quarter(22)),
        )
    )
    rows_with_ids = _add_row_ids(rows)
    return rows_with_ids + rows_with_ids[::7] + rows_with_ids[:1] * 100


def _make_completion_rows(rng: random.Random) -> list[tuple]:
    deadline = quarter(13) + datetime.timedelta(90)
    rows = [
        (
            "leaf 0",
            quarter(12),
            _make_timestamp(deadline, rng.choice([-1, 0])),
            flag,
            flag,
            rng.randrange(-1, 900),
            None,
            3,
        )
        for flag in [True, False, None] * 200
    ]
    rows += [
        (
            "leaf 1",
            quarter(12),
            _make_timestamp(quarter(12)),
            True,
            True,
            2**62,
            2**62,
            None,
        )
    ] * 3
    rows_with_ids = _add_row_ids(rows)
    return rows_with_ids + rows_with_ids[::5]


def _make_area_rows() -> list[tuple]:
    rows = [
        ("ring 0", "four", "ring 1"),
        ("ring 1", "x", "ring 2"),
        ("ring 2", "Hot", "ring 0"),
    ]
    rows += [
        ("self", "negative", "self"),
        ("under self", "four", "self"),
        ("orphan", "four", "unlisted"),
    ]
    rows += [
        (f"deep {n}", "holes", f"deep {n - 1}" if n else "ring 1") for n in range(6)
    ]
    rows += [
        (f"leaf {n}", "Hot" if n % 3 else "zero ends it", "deep 5") for n in range(150)
    ]
    return [
        (*row, "district", [10, 25, 7, None, 40, 3, 0][n % 7])
        for n, row in enumerate(rows)
    ]


def _make_issued_forecast_rows(rng: random.Random) -> list[tuple]:
    days = [
        quarter(rng.randrange(9, 14)) + datetime.timedelta(rng.randrange(50))
        for _ in range(300)
    ]
    return _add_row_ids(
        (quarter(rng.randrange(10, 16)), day, "Hot", 110.0 + rng.randrange(7))
        for day in days
    )


def _make_order_rows() -> list[tuple]:
    order_ts = _make_timestamp(quarter(0))
    return _add_row_ids(
        [
            (None, "O", 5.0, order_ts),
            (1, "O", math.nan, order_ts),
            (2, "O", 5.0, None),
            (3, None, 0.0, order_ts),
        ]
    )
