import gzip
import random
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from quartercast.config import MAX_WHOLE_FILE_BYTES
from quartercast.queries.extracts import csv_files_read, csv_further_columns
from quartercast.sources.csv import EXTRACT_HEADERS
from quartercast.sources.deliveries import (
    parse_deliveries,
    read_delivery_folder,
    unpack_deliveries,
    parse_unpacked_file_id,
)
from quartercast.sources.files import Folder
from tests.by_hand import (
    clean,
    date,
    number,
    parse_priced_records,
    parse_raw_records,
    split_csv,
)
from tests.support import arrow_table, assert_same_rows, settings, table, collect_tuples

HEADER = "Period,Region,Region code,All dwellings Price,Period_dt"
FILES_SCHEMA = "file_id bigint, csv_text string"


def generate_malformed_csvs(count: int) -> list[str]:
    """Generate deliberately malformed CSV text with randomly placed quotes, commas and line endings."""
    rng = random.Random(1)
    headers = [
        HEADER,
        f"\ufeff{HEADER}",
        f'\r\n"Region",Notes,{HEADER}',
        f'"a\nb",{HEADER}',
        "Period;Region",
        "",
    ]
    tokens = [
        "a",
        "b ",
        ",",
        ",",
        '"',
        '""',
        '"x,\n\n"',
        '"y"',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "\\",
        "\u2028",
    ]
    bodies = ("".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(count))
    return [rng.choice(headers) + rng.choice(["\n", "\r\n"]) + body for body in bodies]


def assert_matches_reference_parser(result, texts: dict) -> None:
    expected = {key: parse_raw_records(text) for key, text in texts.items()}
    assert {key for key, _ in collect_tuples(result.refusals)} == {
        key for key in texts if expected[key] is None
    }
    assert_same_rows(
        result.rows, [(key, *record) for key in texts for record in expected[key] or ()]
    )


def write_files(output_dir, texts) -> dict:
    texts_by_uri = {}
    for n, text in enumerate(texts):
        (output_dir / f"{n}.csv").write_bytes(text.encode())
        texts_by_uri[f"file:{output_dir}/{n}.csv"] = text
    return texts_by_uri


def test_malformed_csv_text_matches_reference_parser(spark, at_any_size):
    texts = dict(enumerate(["", "\ufeff", HEADER, *generate_malformed_csvs(2000)]))
    assert_matches_reference_parser(
        parse_deliveries(table(spark, texts.items(), FILES_SCHEMA)), texts
    )


@pytest.mark.parametrize(
    "whole_file_bytes", [10**6, 90, 0], ids=["whole", "mixed", "by_line"]
)
def test_malformed_files_match_reference_parser(spark, tmp_path, whole_file_bytes):
    texts = write_files(tmp_path, generate_malformed_csvs(150))
    with settings(spark, {MAX_WHOLE_FILE_BYTES.name: str(whole_file_bytes)}):
        assert_matches_reference_parser(read_delivery_folder(spark, tmp_path), texts)


def test_malformed_files_match_reference_parser_with_small_input_splits(
    spark, tmp_path
):
    texts = write_files(
        tmp_path,
        [text for text in generate_malformed_csvs(400) if parse_raw_records(text)][:60],
    )
    with settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": "12", MAX_WHOLE_FILE_BYTES.name: "0"},
    ):
        assert_matches_reference_parser(read_delivery_folder(spark, tmp_path), texts)


def test_parses_quoted_fields_spanning_input_splits(spark, tmp_path, as_if_huge):
    notes = [
        '"one\r\n\n""two"",\n"',
        '5" plain',
        '"' + "long\n" * 300 + '"',
        "",
        '"\n"',
    ]
    body = "".join(
        f'2024 Q1,"A, {n}",A1,{n},1/1/2024,{notes[n % 5 if n < 20 else n % 2]}\r\n'
        for n in range(600)
    )
    texts = write_files(
        tmp_path,
        [f"{HEADER},Notes\n{body}", f'{HEADER},Notes\n{body}"never closed\n\n'],
    )
    with settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": "4096", MAX_WHOLE_FILE_BYTES.name: "0"},
    ):
        assert_matches_reference_parser(read_delivery_folder(spark, tmp_path), texts)


def test_long_field_is_not_truncated(spark):
    name = 'a ""b"",\n' * 200_000
    parsed_df = parse_deliveries(
        table(spark, [(1, f'{HEADER}\n,"{name}"')], FILES_SCHEMA)
    ).rows
    assert parsed_df.first()["region_name"] == name.replace('""', '"')


def test_rejections_include_reason(spark):
    texts = [
        f'{HEADER}\n"open',
        f"{HEADER}\n1\n1,2,3,4,5,6",
        "Period,Region,Region code",
    ]
    assert dict(
        collect_tuples(
            parse_deliveries(table(spark, enumerate(texts), FILES_SCHEMA)).refusals
        )
    ) == {
        0: "unclosed quote",
        1: "surplus fields in record 2",
        2: "missing columns: All dwellings Price, Period_dt",
    }


def test_unpacked_paths_sort_in_file_id_order(spark, tmp_path):
    file_ids = [-(2**63), -10, -9, 0, 9, 10, 2**63 - 1]
    unpack_deliveries(
        table(spark, [(n, f"{HEADER}\n{n}") for n in file_ids], FILES_SCHEMA),
        str(tmp_path / "inbox"),
    )
    parsed_df = read_delivery_folder(spark, tmp_path / "inbox").rows
    assert [
        int(label)
        for _, label in sorted(
            collect_tuples(parsed_df.select("source_file", "period_label"))
        )
    ] == file_ids
    assert_same_rows(
        parsed_df.select(parse_unpacked_file_id("source_file"), "period_label"),
        [(n, str(n)) for n in file_ids],
    )


def test_many_small_files_avoid_per_file_directories_tasks_and_jvm_calls(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "in box"
    unpack_deliveries(
        table(spark, [(n, f"{HEADER}\n{n}") for n in range(3000)], FILES_SCHEMA),
        str(landing_dir),
    )
    assert sum(entry.is_dir() for entry in landing_dir.rglob("*")) == 3

    gateway_client = spark.sparkContext._gateway._gateway_client
    with monkeypatch.context() as patch:
        patch.setattr(
            gateway_client,
            "send_command",
            send_command_spy := Mock(wraps=gateway_client.send_command),
        )
        assert len(list(Folder(spark, landing_dir).files())) == 3000
    assert (
        sum(call.args[0].startswith("c\n") for call in send_command_spy.call_args_list)
        < 100
    )

    parsed_df = read_delivery_folder(spark, landing_dir).rows
    assert len(parsed_df.inputFiles()) <= 2 * spark.sparkContext.defaultParallelism
    assert_same_rows(
        parsed_df.select(parse_unpacked_file_id("source_file"), "period_label"),
        [(n, str(n)) for n in range(3000)],
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_unpack_is_consistent_across_file_systems_and_does_not_overwrite(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(Folder, "mounted_path", lambda _: None)
    files_df = table(
        spark, [(-1, f'{HEADER}\r\n"é\n"'), (2, ""), (3, None)], FILES_SCHEMA
    )
    unpack_deliveries(files_df, f"file://{tmp_path}/inbox")
    parsed_df, rejections_df = read_delivery_folder(spark, tmp_path / "inbox")
    file_id = parse_unpacked_file_id("source_file")
    assert_same_rows(parsed_df.select(file_id, "period_label"), [(-1, "é\n")])
    assert_same_rows(
        rejections_df.select(file_id, "reason"), [(2, "empty file"), (3, "empty file")]
    )
    with pytest.raises(FileExistsError):
        unpack_deliveries(files_df, str(tmp_path / "inbox"))


def test_uncompressed_files_bypass_text_reader_and_gzip_files_are_decompressed(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "a.csv").write_bytes(f"\ufeff{HEADER}\r\né".encode())
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameReader, "text", None)
        assert collect_tuples(
            read_delivery_folder(spark, tmp_path).rows.select("period_label")
        ) == [("é",)]
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(f"{HEADER}\nb".encode()))
    (tmp_path / "c").write_text(f"{HEADER}\nc")
    parsed_df, rejections_df = read_delivery_folder(spark, tmp_path)
    assert_same_rows(parsed_df.select("period_label"), [("é",), ("b",), ("c",)])
    assert rejections_df.isEmpty()


def test_every_non_marker_file_is_read_or_rejected(spark, tmp_path):
    landing_dir = tmp_path / "_inbox"
    (landing_dir / "_old").mkdir(parents=True)
    for name in ("a.csv", "_b.csv", ".c.csv", "_old/d.csv"):
        (landing_dir / name).write_text(f"{HEADER}\n{name}")
    for name in ("empty.csv", "_SUCCESS", ".gone.csv.crc"):
        (landing_dir / name).touch()
    parsed_df, rejections_df = read_delivery_folder(spark, landing_dir)
    assert collect_tuples(parsed_df.select("period_label")) == [("a.csv",)]
    reasons = {
        file.removeprefix(f"file:{landing_dir}/"): reason
        for file, reason in collect_tuples(rejections_df)
    }
    hidden_file_reasons = dict.fromkeys(
        ["_b.csv", ".c.csv", "_old/d.csv"], "hidden by its name"
    )
    assert reasons == {"empty.csv": "empty file", **hidden_file_reasons}


def test_load_preserves_extra_columns(spark, odd_dir, tmp_path):
    extract_files = pq.read_table(f"{odd_dir}/extract_files.parquet").to_pydict()
    texts_by_id = dict(zip(extract_files["file_id"], extract_files["csv_text"]))
    texts_by_id[-5] = (
        f'{HEADER},a.b,,a.b,A.B,New dwellings Price\nQ,R,C,1,1/1/2021," x,""\\\ny ",2,3,NA\n'
    )
    pq.write_table(
        arrow_table(texts_by_id.items(), FILES_SCHEMA),
        tmp_path / "extract_files.parquet",
    )
    expected = []
    for file_id, text in texts_by_id.items():
        header, *records = (
            split_csv(text) if parse_priced_records(text) is not None else [[]]
        )
        for record_no, record in enumerate(records, 1):
            cells = dict(reversed(list(zip(header, record + [""] * len(header)))))
            parsed_values = (
                clean(cells["Region"]),
                date(cells["Period_dt"]),
                number(cells["All dwellings Price"]),
            )
            extra_columns = set(header) - {"", *EXTRACT_HEADERS.values()}
            expected += [
                (file_id, record_no, name, *parsed_values, clean(cells[name]))
                for name in extra_columns
            ]
    assert_same_rows(csv_further_columns(spark, str(tmp_path)), expected)


def test_sample_deliveries_match_reference_parser(spark, odd_dir):
    files = pq.read_table(f"{odd_dir}/extract_files.parquet").to_pylist()
    expected = [
        (file["file_id"], *record)
        for file in files
        for record in parse_raw_records(file["csv_text"]) or ()
    ]
    assert_same_rows(csv_files_read(spark, odd_dir), expected)
