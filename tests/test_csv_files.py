"""Tests for reading and writing CSV directories. All edge-case text is synthetic."""

from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest

from ledgerlens import SchemaError, scan_transactions_csv
from ledgerlens.books import stack_books
from ledgerlens.functions.fields import NULL_MARKERS
from ledgerlens.operators.validation import validate_inputs
from ledgerlens.schema import FINDINGS_SCHEMA, TRANSACTION_HEADERS, TRANSACTIONS_SCHEMA
from ledgerlens.sources.csv_files import (
    read_findings_csv,
    write_csv,
    write_findings_csv,
)
from ledgerlens.sources.tables import read_ledger
from tests.rows import entry, frame, values

HEADER = "Date,Amount,Description,Transaction_ID\n"


def test_resolves_columns_by_name_and_keeps_extra_columns(spark, tmp_path):
    text = (
        "\ufeffTransaction_ID,Cost.Centre,Description,Amount,Date\r\n"
        'N/A,north,"say ""hi"", twice",12,2024-03-10 02:30:00\r\n'
        "TX1,, padded ,oops,2024-03-11\r\n"
    )
    (tmp_path / "bank.csv").write_bytes(text.encode())
    df = scan_transactions_csv(spark, str(tmp_path))
    assert df.columns == [*TRANSACTIONS_SCHEMA.names, "Cost.Centre"]
    assert sorted(map(tuple, df.collect())) == [
        (0, datetime(2024, 3, 10, 2, 30), 12, 'say "hi", twice', None, "north"),
        (1, datetime(2024, 3, 11), None, " padded ", "TX1", None),
    ]


def test_extra_column_with_reserved_name_is_prefixed(spark, tmp_path):
    (tmp_path / "ledger.csv").write_text(f"Row_ID,{HEADER}77,2024-01-01,1,x,\n")
    generated_ids_df = scan_transactions_csv(spark, str(tmp_path))
    assert values(generated_ids_df, "row_id", "own_Row_ID") == [(0, "77")]
    assert values(scan_transactions_csv(spark, str(tmp_path), "Row_ID"), "row_id") == [
        (77,)
    ]


def test_rejects_header_missing_required_columns(spark, tmp_path):
    (tmp_path / "ledger.csv").write_text("Date,amount,Description\n2024-01-01,1,x\n")
    with pytest.raises(SchemaError, match="lacks Amount, Transaction_ID"):
        scan_transactions_csv(spark, str(tmp_path))


@pytest.mark.parametrize("multiline", [True, False])
def test_quarantines_records_with_extra_fields_but_accepts_short_records(
    spark, tmp_path, multiline
):
    records = ["2024-01-01,1,000,rent,", "2024-01-01,5,no ID", "2024-01-01,7,fine,"]
    (tmp_path / "bank.csv").write_text(HEADER + "\n".join(records))
    df = scan_transactions_csv(spark, str(tmp_path), multiline=multiline, keep_raw=True)
    valid_df, quarantine_df = validate_inputs(
        stack_books(df.limit(0), df), datetime(2025, 1, 1)
    )
    assert values(valid_df, "row_id", "amount") == [(1, 5), (2, 7)]
    (quarantined,) = quarantine_df.collect()
    assert (quarantined.amount, quarantined.raw_record) == (None, records[0])
    assert {reason.rule for reason in quarantined.reasons} == {"malformed_record"}


def test_parses_custom_time_format(spark, tmp_path):
    (tmp_path / "ledger.csv").write_text(
        f"{HEADER}10.03.2024 02:30,1,x,\n2024-03-10,1,y,\n"
    )
    df = scan_transactions_csv(spark, str(tmp_path), time_format="dd.MM.yyyy HH:mm")
    assert values(df, "row_id", "txn_ts") == [
        (0, datetime(2024, 3, 10, 2, 30)),
        (1, None),
    ]


@pytest.mark.parametrize(
    ("telling", "ambiguous"),
    [
        ("01/15/2024", datetime(2024, 3, 4, 5, 6)),
        ("15.01.2024", datetime(2024, 4, 3, 5, 6)),
    ],
)
def test_infers_date_and_number_formats(spark, tmp_path, telling, ambiguous):
    records = [
        f"{telling},1e3",
        "3/4/2024 5:06,-25E-4",
        "2024/1/15,1e99",
        "2024-02-30,1e",
    ]
    (tmp_path / "bank.csv").write_text(
        HEADER + "".join(f"{record},x,\n" for record in records)
    )
    assert values(
        scan_transactions_csv(spark, str(tmp_path)), "row_id", "txn_ts", "amount"
    ) == [
        (0, datetime(2024, 1, 15), 1000),
        (1, ambiguous, Decimal("-0.0025")),
        (2, datetime(2024, 1, 15), None),
        (3, None, None),
    ]


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    ("last_record", "order", "parses"),
    [
        ("12/31/2024,1,x,", "mdy", 0),
        ("2024/12/31 23:59,1,x,", "mdy", 0),
        ("12/31/2024,1,due 31/12/2024,", "mdy", 1),
        ("31/12/2024,1,one field,too,many", "mdy", 1),
        ('"13-1-2024 5:06",1,x,', "dmy", 1),
        ("99.99.2024,1,x,", "dmy", 1),
    ],
)
def test_date_order_inference_parses_records_only_if_a_line_looks_day_first(
    spark, tmp_path, monkeypatch, multiline, last_record, order, parses
):
    df_class, parse_calls = type(spark.range(0)), []
    is_empty = df_class.isEmpty
    monkeypatch.setattr(
        df_class, "isEmpty", lambda self: parse_calls.append(1) or is_empty(self)
    )
    (tmp_path / "a.csv").write_text(f"\n{HEADER},,,\nN/A,1,,TX1\nN/A,1,,TX1\n")
    (tmp_path / "b.csv").write_text(HEADER + "03/04/2024,2,x,\n" * 300 + last_record)
    (tmp_path / "c.csv").write_text("\n\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        df = scan_transactions_csv(
            spark, str(tmp_path), multiline=multiline, keep_raw=True
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert values(df.where("amount = 2"), "date_order") == [(order,)] * 300
    assert values(df.where("row_id < 3"), "txn_ts", "date_order") == [(None, None)] * 3
    assert len(parse_calls) == parses


def test_handles_headers_and_line_endings_per_file(spark, tmp_path):
    file_contents = {
        "a b.csv": f'{HEADER}2024-01-01,1,"a\r\nb",TX1\n',
        "b.csv": "Transaction_ID,Amount,Date,Description\r\n"
        'TX2,2,2024-01-01,"c\r\nd\ne"\r\n\r\nTX3,3,2024-01-01,\r\nTX4,4\r\nTX5,5,,f,g\r\nTX6,6,,h',
        "c.csv": "",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())
    df = scan_transactions_csv(spark, str(tmp_path))
    assert values(df, "row_id", "txn_id", "amount", "description") == [
        (0, "TX1", 1, "a\r\nb"),
        (1, "TX2", 2, "c\r\nd\ne"),
        (2, "TX3", 3, None),
        (3, "TX4", 4, None),
        (4, None, None, None),
        (5, "TX6", 6, "h"),
    ]


def test_row_ids_follow_file_order_regardless_of_partitioning(spark, tmp_path):
    for name, numbers in (
        ("a.csv", range(40)),
        ("b.csv", range(40, 900)),
        ("c.csv", range(0)),
    ):
        (tmp_path / name).write_text(
            HEADER + "".join(f"2024-01-01,{n},x,\n" for n in numbers)
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        df = scan_transactions_csv(spark, str(tmp_path), multiline=False)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert values(df, "row_id", "amount") == [(number, number) for number in range(900)]


def test_ledger_csv_round_trip(spark, awkward_dir, tmp_path):
    ledger_df = read_ledger(spark, awkward_dir).select(*TRANSACTIONS_SCHEMA.names)
    write_csv(
        ledger_df.repartition(3),
        f"{tmp_path}/ledger",
        {"row_id": "Row", **TRANSACTION_HEADERS},
    )
    expected_df = ledger_df.replace(list(NULL_MARKERS), None, ["description", "txn_id"])
    assert values(scan_transactions_csv(spark, f"{tmp_path}/ledger", "Row")) == values(
        expected_df
    )


def test_findings_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    chars = ['"', ",", "\\", "\n", "\r", " ", "a"]
    texts = [
        None,
        "N/A",
        *("".join(t) for size in range(5) for t in product(chars, repeat=size)),
    ]
    rows = [
        {**entry(0, text, "-0.0001", text), "finding_type": "Bank Only"}
        for text in texts
    ]
    findings_df = frame(
        spark, [{**row, "notes": row["txn_id"]} for row in rows], FINDINGS_SCHEMA
    )
    for _ in range(2):
        write_findings_csv(findings_df, str(tmp_path))
    assert values(read_findings_csv(spark, str(tmp_path))) == values(findings_df)


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "report" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        write_findings_csv(frame(spark, [], FINDINGS_SCHEMA), str(tmp_path))
    assert unrelated_file.read_text() == "keep me"
