"""Tests for CSV ingestion and export. The malformed lines below are synthetic test data."""

import random
import re
from datetime import date, datetime

import pytest

from revspine.ingest.loaders import load_delivery, load_extract
from revspine.session import with_settings
from revspine.sinks.csv import export_csv
from revspine.sinks.tables import SnapshotTable
from revspine.sources.csv_files import read_csv_files
from revspine.sources.csv_lines import read_delivery, split_delivery
from revspine.sources.inputs import read_source
from revspine.sources.schemas import RAW_SCHEMAS
from tests.odd_data import NAMES
from tests.support import make_df, collect_sorted_rows, stopped_at_write

RATES = "raw_exchange_rates"
RATES_HEADER = "rate_date,currency,rate_to_usd"


def round_trip(df, folder):
    return read_csv_files(df.sparkSession, export_csv(df, str(folder)), df.schema)


@pytest.mark.parametrize("name", RAW_SCHEMAS)
def test_round_trip_preserves_values_except_empty_strings(
    spark, odd_dir, tmp_path, name
):
    df = read_source(spark, odd_dir, name)
    assert collect_sorted_rows(round_trip(df, tmp_path)) == collect_sorted_rows(
        df.replace("", None)
    )


def test_round_trip_preserves_special_characters_in_any_column_position(
    spark, tmp_path
):
    values = [
        *filter(None, NAMES),
        '""',
        ",",
        "\n",
        "\r",
        "\0",
        "\0start",
        "\ufeffmark",
        '"a"b',
        'a,"',
        None,
    ]
    values += ['\0"', '"\0"', 'a\0\0"b', ",\0"]
    df = make_df(
        spark,
        "raw_accounts",
        [dict.fromkeys(("account_id", "country", "status"), value) for value in values],
    )
    assert collect_sorted_rows(round_trip(df, tmp_path)) == collect_sorted_rows(df)


def test_round_trip_preserves_boundary_values(spark, tmp_path):
    records = [
        {"amount": "-999999.999999", "invoice_date": date.min, "paid_at": datetime.min},
        {"amount": "0.000001", "invoice_date": date.max, "paid_at": datetime.max},
        {"amount": 0, "invoice_date": "1582-10-10", "paid_at": "2024-09-08 00:30:00"},
    ]
    df = make_df(spark, "raw_invoices", records)
    assert collect_sorted_rows(round_trip(df, tmp_path)) == collect_sorted_rows(df)


def test_reads_crlf_line_endings_and_utf8_bom(spark, tmp_path):
    (tmp_path / f"{RATES}.csv").write_bytes(
        f"{RATES_HEADER}\r\n2025-01-01,EUR,2\r\n".encode("utf-8-sig")
    )
    assert collect_sorted_rows(read_source(spark, str(tmp_path), RATES)) == [
        (date(2025, 1, 1), "EUR", 2)
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (f"{RATES_HEADER}\n2025-01-01,EUR", "MALFORMED"),
        (f"{RATES_HEADER}\n2025-01-01,EUR,1,extra", "MALFORMED"),
        (f'{RATES_HEADER}\n2025-01-01,"EUR,1\n2025-01-02,EUR,1', "MALFORMED"),
        (f"{RATES_HEADER}\n2025-02-30,EUR,1", "rate_date is no valid date"),
        (f"{RATES_HEADER}\n2025-01-01,EUR,1000000", "rate_to_usd is no valid decimal"),
        (f'{RATES_HEADER}\n2025-01-01,EUR,"1,5"', "rate_to_usd is no valid decimal"),
        ("currency,rate_date,rate_to_usd\nEUR,2025-01-01,1", "header does not conform"),
    ],
)
def test_malformed_file_fails_load_and_preserves_existing_table(
    spark, tmp_path, text, complaint
):
    (tmp_path / "good.csv").write_text(f"{RATES_HEADER}\n2024-01-01,GBP,3")
    (tmp_path / "bad.csv").write_text(text)
    load_extract(spark, {RATES: str(tmp_path / "good.csv")}, str(tmp_path))
    with pytest.raises(Exception, match=complaint):
        load_extract(spark, {RATES: str(tmp_path / "bad.csv")}, str(tmp_path))
    assert collect_sorted_rows(SnapshotTable(spark, f"{tmp_path}/{RATES}").read()) == [
        (date(2024, 1, 1), "GBP", 3)
    ]


def test_delivery_is_split_into_records_and_unclosed_quote_quarantines_only_its_line(
    spark, tmp_path
):
    files = {
        "raw_accounts/a.csv": 'header\r\nA,"two\nlines",us,,active\r\n\r\nB,"open,us,,active\r\nC,"x",us,,trial',
        "raw_accounts/b.csv": "header\nD,,,soon,\n",
        "refunds/a.csv": "header\n1,2\n",
    }
    for file_name, text in files.items():
        path = tmp_path / "deliveries" / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    tables = load_delivery(
        read_source(spark, str(tmp_path), "csv_lines"), str(tmp_path / "out")
    )
    assert collect_sorted_rows(
        tables["raw_accounts"], "line_no", "account_name", "status"
    ) == [
        (2, "two\nlines", "active"),
        (5, "x", "trial"),
    ]
    assert collect_sorted_rows(tables["quarantine"], "file_name", "line", "reason") == [
        ("raw_accounts/a.csv", 'B,"open,us,,active', "structure"),
        ("raw_accounts/b.csv", "D,,,soon,", "value"),
        ("refunds/a.csv", "1,2", "structure"),
    ]


def test_reading_across_input_splits_matches_whole_file_parse(spark, tmp_path):
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
    record_pattern = re.compile(
        rf"(?!\Z)({field_pattern}(?:,{field_pattern})*|[^\n]*?)(?:\r?\n|\Z)"
    )
    rng, expected = random.Random(0), []
    (tmp_path / "raw_accounts").mkdir()
    for file_index, ending in enumerate(["x", "\n", '"', "\r\n"]):
        file_name = f"raw_accounts/{file_index}.csv"
        text = (
            "".join(
                rng.choices(
                    ["a", "é", ",", ',"', '",', '"', '""', "\n", "\n", "\r\n"], k=6_000
                )
            )
            + ending
        )
        (tmp_path / file_name).write_bytes(text.encode())
        expected += [
            (file_name, *numbered_record)
            for numbered_record in enumerate(record_pattern.findall(text), start=1)
        ]
    assert sum("\n" in line for *_, line in expected) > 100
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert (
            collect_sorted_rows(
                read_delivery(spark, str(tmp_path)), "file_name", "line_no", "line"
            )
            == expected
        )


def test_overwritten_file_lines_are_loaded_or_quarantined_exactly_once(spark, tmp_path):
    path = tmp_path / "deliveries" / "raw_accounts" / "accounts.csv"
    path.parent.mkdir(parents=True)
    for text in ("header\nA,,,,\nbad", "header\nB,,,,\nworse", "header\nB,,,,\nworse"):
        path.write_text(text)
        tables = load_delivery(
            read_source(spark, str(tmp_path), "csv_lines"), str(tmp_path / "out")
        )
    assert collect_sorted_rows(tables["raw_accounts"], "account_id", "line_no") == [
        ("A", 2),
        ("B", 2),
    ]
    assert collect_sorted_rows(tables["quarantine"], "line") == [("bad",), ("worse",)]
    assert (
        len(
            {
                row
                for table in tables.values()
                for row in collect_sorted_rows(table, "line_id")
            }
        )
        == 4
    )


def test_long_lines_are_parsed_without_truncation(spark):
    account_name = '",' * 100_000
    raw_lines = [
        'A,"' + account_name.replace('"', '""') + '",us,,active',
        '"",' * 100_000,
    ]
    file_metadata = {"table_name": "raw_accounts", "file_name": "long.csv"}
    records = [
        {**file_metadata, "line_id": line_no, "line_no": line_no, "line": text}
        for line_no, text in enumerate(raw_lines, 2)
    ]
    tables = split_delivery(make_df(spark, "csv_lines", records))
    assert collect_sorted_rows(tables["raw_accounts"], "account_name") == [
        (account_name,)
    ]
    assert collect_sorted_rows(tables["quarantine"], "line_no", "reason") == [
        (3, "structure")
    ]


def test_lines_are_stored_exactly_once_after_partial_delivery_failure_and_retry(
    spark, odd_dir, tmp_path
):
    lines_df = read_source(spark, odd_dir, "csv_lines")
    load_delivery(lines_df.filter("line_no < 50"), str(tmp_path))
    with stopped_at_write(2):
        load_delivery(lines_df, str(tmp_path))
    tables = load_delivery(lines_df, str(tmp_path))

    stored_line_ids = sorted(
        row
        for table in tables.values()
        for row in collect_sorted_rows(table, "line_id")
    )
    assert stored_line_ids == collect_sorted_rows(
        lines_df.filter("line_no > 1 AND line <> ''"), "line_id"
    )
    assert set(collect_sorted_rows(tables["quarantine"], "line_id", "line")) < set(
        collect_sorted_rows(lines_df, "line_id", "line")
    )
