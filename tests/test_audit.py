"""End-to-end audit tests, from input data to output files."""

import csv
import math
import re
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from ledgerlens import (
    LENIENT,
    THOROUGH,
    InvalidInputError,
    SchemaError,
    audit_files,
    run_audit,
    storage,
)
from ledgerlens.cli import main
from ledgerlens.functions.times import utc_now
from ledgerlens.plans.run_log import RunLog
from ledgerlens.queries import CATALOG, audits, get_reference_sql
from ledgerlens.queries.period import AUDIT_TIME
from ledgerlens.schema import FINDING_KEY, FINDINGS_LOG_SCHEMA, TRANSACTION_COLUMNS
from ledgerlens.sources.csv_files import read_findings_csv
from ledgerlens.sources.tables import read_exports
from tests.compare import assert_same_table, run_sql
from tests.rows import entry, frame, read_stored_rows, values, write_tables

HIGH_RISK_FILTER = "finding_type = 'High Risk Transaction'"
GENERATED_AT_PATTERN = r"Generated: \d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC\n"
DAYS = [datetime(2023, 1, day) for day in (1, 2, 3, 4)]

# Two matched transactions, a duplicated ledger entry with no bank match, and a bank-only fee.
LEDGER = [
    entry(0, "TX1234567890", 100, "Sale", DAYS[0]),
    entry(1, "TX1234567891", 200, "Refund", DAYS[1]),
    entry(2, "TX1234567892", 300, "Sale", DAYS[2]),
    entry(3, "TX1234567892", 300, "Sale", DAYS[2]),
]
BANK = [
    entry(0, "TX1234567890", 100, "Deposit", DAYS[0]),
    entry(1, "TX1234567891", 200, "Withdrawal", DAYS[1]),
    entry(2, "TX1234567893", -50, "Bank Fee", DAYS[3]),
]
EXPECTED_REPORT = [
    ("Bank Only", "TX1234567893", DAYS[3], -50, "Bank Fee"),
    ("Duplicate in Ledger", "TX1234567892", DAYS[2], 300, "Sale"),
    ("High Risk Transaction", "TX1234567890", DAYS[0], 100, "Sale"),
    ("Ledger Only", "TX1234567892", DAYS[2], 300, "Sale"),
]


def read_csv_rows(directory: Path) -> list[dict]:
    rows = []
    for part_file in sorted(directory.glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_output_text(directory: Path) -> str:
    return "".join(part_file.read_text() for part_file in directory.glob("part-*"))


def write_csv_input(rows: list[dict], path: Path) -> str:
    lines = (
        f"{r['txn_ts']:%Y-%m-%d},{r['amount']},{r['description']},{r['txn_id']}"
        for r in rows
    )
    header = "Date,Amount,Description,Transaction_ID,Side,Notes,Cost.Centre"
    path.write_text(
        "\n".join([header, *(f"{line},debit,checked,north" for line in lines)])
    )
    return str(path)


@pytest.mark.parametrize("config", [THOROUGH, LENIENT], ids=["thorough", "lenient"])
def test_small_audit_produces_expected_report(spark, tmp_path, config):
    audit = run_audit(
        frame(spark, LEDGER), frame(spark, BANK), AUDIT_TIME, str(tmp_path), config
    )
    assert values(audit.report, *FINDING_KEY) == EXPECTED_REPORT
    assert [tuple(row.values()) for row in read_csv_rows(tmp_path / "summary")] == [
        ("Bank Only", "High", "1", "50.00"),
        ("Duplicate in Ledger", "Medium", "1", "300.00"),
        ("High Risk Transaction", "High", "1", "100.00"),
        ("Ledger Only", "High", "1", "300.00"),
    ]
    assert re.fullmatch(
        f"Total findings: 4\n{GENERATED_AT_PATTERN}",
        read_output_text(tmp_path / "headline"),
    )
    assert len(read_csv_rows(tmp_path / "breakdown")) == 12
    (metrics,) = read_csv_rows(tmp_path / "metrics")
    assert [int(value) for value in metrics.values()] == [
        4,
        3,
        0,
        0,
        2,
        3,
        1,
        0,
        0,
        1,
        3,
        4,
    ]


def test_clean_audit_overwrites_stale_report_with_header_only(spark, tmp_path):
    (tmp_path / "report" / "_temporary").mkdir(parents=True)
    (tmp_path / "report" / "part-00000.csv").write_text(
        "left by a run that was stopped"
    )
    run_audit(
        frame(spark, LEDGER[:1]),
        frame(spark, BANK[:1]),
        AUDIT_TIME,
        str(tmp_path),
        LENIENT,
    )
    header = "Type,Transaction_ID,Date,Amount,Description,Severity,Notes\n"
    assert read_output_text(tmp_path / "report") == header
    assert re.fullmatch(
        f"No findings.\n{GENERATED_AT_PATTERN}", read_output_text(tmp_path / "headline")
    )


def test_rejects_missing_columns_and_wrong_types(spark):
    df = frame(spark, LEDGER)
    with pytest.raises(SchemaError, match="ledger: txn_id is missing"):
        run_audit(df.drop("txn_id"), df)
    with pytest.raises(SchemaError, match="bank: amount is double"):
        run_audit(df, df.withColumn("amount", df.amount.cast("double")))


def test_strict_audit_fails_fast_and_writes_only_run_log(spark, tmp_path):
    ledger_df = frame(spark, [*LEDGER, entry(9, "TX12", 0)])
    with pytest.raises(
        InvalidInputError, match="amount not_positive: 1; ledger txn_id id_format"
    ):
        run_audit(ledger_df, frame(spark, BANK), AUDIT_TIME, str(tmp_path), strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["runs"]


def test_run_log_records_timing_and_status_of_each_run(spark, tmp_path):
    ledger = [*LEDGER, entry(9, "TX12")]
    data_dir = write_tables(tmp_path, ledger_entries=ledger, bank_entries=BANK)
    before_ts = utc_now()
    first, second = sorted(audits.audit_run_log(spark, data_dir).collect())
    assert first[:8] == (1, AUDIT_TIME, "completed", None, 8, 1, 3, 4)
    assert second[:3] + second[4:8] == (2, AUDIT_TIME, "failed", 8, 1, None, None)
    assert "id_format" in second.error and second.generated_ts is None
    ended_ts = first.started_ts + timedelta(seconds=first.duration_seconds + 0.01)
    assert (
        before_ts
        <= first.started_ts
        < first.generated_ts
        <= ended_ts
        <= second.started_ts
        < utc_now()
    )


def test_duplicate_findings_keep_earliest_log_entry(spark):
    versions = [(7, "High", "a"), (3, "Medium", "z"), (5, "Low", "b")]
    version_fields = (
        dict(zip(["finding_id", "severity", "notes"], version)) for version in versions
    )
    log_rows = [
        {**BANK[2], "finding_type": "Bank Only", **fields} for fields in version_fields
    ]
    previous_df = frame(spark, log_rows, FINDINGS_LOG_SCHEMA)
    audit = run_audit(
        frame(spark, []), frame(spark, BANK[2:]), config=LENIENT, previous=previous_df
    )
    assert values(audit.report, "severity", "notes") == [("Medium", "z")]


def test_audit_scans_each_input_once_and_removes_staged_copy(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    ledger_df, bank_df = (frame(spark, rows) for rows in (LEDGER, BANK))
    audit = run_audit(
        *(df.mapInArrow(count_rows, df.schema) for df in (ledger_df, bank_df))
    )
    assert (
        values(audit.report, *FINDING_KEY) == EXPECTED_REPORT
        and audit.quarantine.isEmpty()
    )
    assert rows_read.value == len(LEDGER) + len(BANK)
    checkpoint_dir = Path(storage.get_checkpoint_dir(spark).removeprefix("file:"))
    assert not list(checkpoint_dir.parent.rglob("validated-*"))


def test_cli_audits_csv_files_and_preserves_previous_findings(spark, tmp_path):
    output = str(tmp_path / "audit")
    command = [
        "audit",
        "--bank",
        write_csv_input(BANK, tmp_path / "bank.csv"),
        "--output",
        output,
    ]
    unparseable_row = {**entry(4, "TX1234567894"), "amount": "twelve"}
    initial_args = [
        "--ledger",
        write_csv_input([*LEDGER, unparseable_row], tmp_path / "ledger.csv"),
        "--lenient",
    ]
    assert main([*command, *initial_args, "--strict"]) == 1
    assert main([*command, *initial_args]) == 0
    (quarantined,) = spark.read.parquet(f"{output}/quarantine").collect()
    assert (quarantined.row_id, quarantined.raw_amount) == (4, "twelve")
    assert quarantined.reasons == [("amount", "bad_type")]

    corrected_args = [
        "--ledger",
        write_csv_input(LEDGER[:2], tmp_path / "corrected.csv"),
        "--lenient",
    ]
    assert main([*command, *corrected_args, "--previous", output]) == 0
    assert values(read_findings_csv(spark, output), *FINDING_KEY) == EXPECTED_REPORT


def test_interrupted_audit_preserves_previous_findings(spark, tmp_path, capsys):
    output = str(tmp_path / "audit")
    command = [
        "audit",
        "--bank",
        write_csv_input(BANK, tmp_path / "b.csv"),
        "--output",
        output,
        "--lenient",
    ]
    rerun_command = [
        *command,
        "--ledger",
        write_csv_input(LEDGER[:2], tmp_path / "new.csv"),
        "--previous",
        output,
    ]
    assert (
        main(rerun_command) == 1 and "not written to its end" in capsys.readouterr().err
    )
    assert (
        main([*command, "--ledger", write_csv_input(LEDGER, tmp_path / "old.csv")]) == 0
    )

    # Inject a failure when the report write starts, then when the staged report is moved into place.
    for target, attr_name in (DataFrameWriter, "save"), (storage, "move"):

        def fail_on_report(
            obj, path, *args, original=getattr(target, attr_name), **kwargs
        ):
            if f"{storage.PENDING}/report" in path:
                raise OSError("stopped on purpose")
            original(obj, path, *args, **kwargs)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(target, attr_name, fail_on_report)
            assert main(rerun_command) == 1
        assert values(read_findings_csv(spark, output), *FINDING_KEY) == EXPECTED_REPORT

    assert main(rerun_command) == 0
    assert len(read_csv_rows(Path(output, "report"))) == len(EXPECTED_REPORT)
    statuses = [
        status for _, status in values(RunLog(spark, output).read(), "run_no", "status")
    ]
    assert statuses == ["completed", "failed", "failed", "completed"]


def test_cli_accepts_different_ledger_and_bank_formats(spark, tmp_path, capsys):
    header = "Date,Amount,Description,Transaction_ID"
    (tmp_path / "ledger.csv").write_text(f"{header}\n5 Jan 2024,7,Rent,TX0000000001\n")
    (tmp_path / "bank").mkdir()
    statement = f'{header}\r\n01/15/2024 10:30,1e3,"b\r\nc",TX0000000002\r\n'
    (tmp_path / "bank" / "a.csv").write_bytes(statement.encode())
    command = [
        "audit",
        "--ledger",
        f"{tmp_path}/ledger.csv",
        "--bank",
        f"{tmp_path}/bank",
    ]
    command += [
        "--ledger-time-format",
        "d MMM yyyy",
        "--output",
        f"{tmp_path}/out",
        "--lenient",
    ]
    assert main([*command, "--strict"]) == 0

    (tmp_path / "bank" / "b.csv").write_text("Date,Description,Transaction_ID\n")
    assert main(command) == 1
    assert "b.csv: the header lacks Amount" in capsys.readouterr().err
    log_df = RunLog(spark, f"{tmp_path}/out").read()
    assert values(log_df, "status") == [("completed",), ("failed",)]
    assert values(
        read_findings_csv(spark, f"{tmp_path}/out"), *TRANSACTION_COLUMNS
    ) == [
        ("TX0000000001", datetime(2024, 1, 5), 7, "Rent"),
        ("TX0000000002", datetime(2024, 1, 15, 10, 30), 1000, "b\r\nc"),
    ]


def test_cli_lists_and_runs_named_queries(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(CATALOG)
    output = str(tmp_path / "result")
    assert (
        main(["query", "matched_count", "--data", awkward_dir, "--output", output]) == 0
    )
    assert_same_table(
        spark.read.parquet(output),
        run_sql(get_reference_sql("matched_count"), awkward_dir),
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_report_and_metrics_cover_exactly_the_valid_rows(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    report_df = audits.audit_books(spark, data_dir, str(tmp_path))
    rule_findings = run_sql(audits.RULE_FINDINGS_OF_VALID_ROWS_SQL, data_dir)
    assert_same_table(report_df.where(f"NOT {HIGH_RISK_FILTER}"), rule_findings)
    assert values(read_findings_csv(spark, str(tmp_path))) == values(report_df)

    violations = run_sql(audits.VALIDATE_ENTRIES_SQL, data_dir).to_pylist()
    invalid_keys = {(row["side"], row["row_id"]) for row in violations}
    assert values(
        spark.read.parquet(f"{tmp_path}/quarantine"), "side", "row_id"
    ) == sorted(invalid_keys)
    ledger, bank = (
        [
            r
            for r in read_stored_rows(data_dir, f"{side}_entries")
            if (side, r["row_id"]) not in invalid_keys
        ]
        for side in ("ledger", "bank")
    )
    high_risk_rows = values(report_df.where(HIGH_RISK_FILTER), *TRANSACTION_COLUMNS)
    assert set(high_risk_rows) <= {
        tuple(map(row.get, TRANSACTION_COLUMNS)) for row in ledger
    }

    (metrics,) = audits.audit_metrics(spark, data_dir).collect()
    bank_id_counts = Counter(row["txn_id"] for row in bank if row["txn_id"] is not None)
    assert metrics.ledger_rows - metrics.ledger_invalid == len(ledger)
    assert metrics.bank_rows - metrics.bank_invalid == len(bank)
    assert metrics.matched_pairs == sum(bank_id_counts[row["txn_id"]] for row in ledger)
    assert (
        metrics.reported_by_rules
        == rule_findings.num_rows
        == metrics.reported_total - len(high_risk_rows)
    )
    assert (
        0
        < len(high_risk_rows)
        <= metrics.high_risk_count
        <= math.ceil(0.05 * len(ledger))
    )


def test_lenient_audit_accepts_any_id_and_matches_on_id_only(spark, awkward_dir):
    report_df = audits.audit_books_lenient(spark, awkward_dir).where(
        f"NOT {HIGH_RISK_FILTER}"
    )
    assert_same_table(report_df, run_sql(audits.LENIENT_RULE_FINDINGS_SQL, awkward_dir))


def test_file_pairs_are_audited_independently(spark, awkward_dir, tmp_path):
    report_df = audits.audit_file_pairs(spark, awkward_dir, str(tmp_path))
    rule_findings = run_sql(get_reference_sql("stream_audit_exports"), awkward_dir)
    assert_same_table(report_df.where(f"NOT {HIGH_RISK_FILTER}"), rule_findings)

    counts = Counter(str(audit_id) for (audit_id,) in values(report_df, "audit_id"))
    assert (
        Counter(row["audit_id"] for row in read_csv_rows(tmp_path / "report")) == counts
    )
    outcomes = read_csv_rows(tmp_path / "outcomes")
    validation_results = run_sql(
        get_reference_sql("audit_input_gate"), awkward_dir
    ).to_pylist()
    assert {(int(r["audit_id"]), r["verdict"]) for r in outcomes} == {
        (row["audit_id"], row["verdict"]) for row in validation_results
    }
    assert len(read_csv_rows(tmp_path / "violations")) == sum(
        row["ledger_errors"] + row["bank_errors"] + row["id_warnings"]
        for row in validation_results
    )

    files_df, lines_df = read_exports(spark, awkward_dir)
    audit_filter = f"audit_id = {report_df.where(HIGH_RISK_FILTER).first().audit_id}"
    single_audit = audit_files(files_df.where(audit_filter), lines_df, AUDIT_TIME)
    assert values(single_audit.report) == values(report_df.where(audit_filter))


def test_accepted_audit_without_findings_is_recorded_as_clean(spark, awkward_dir):
    files_df, lines_df = read_exports(spark, awkward_dir)
    headers_only_df = files_df.where("audit_id <= 2").replace(2, 1, "audit_id")
    outcomes_df = audit_files(headers_only_df, lines_df, AUDIT_TIME).outcomes()
    assert values(outcomes_df, "verdict", "finding_count", "outcome") == [
        ("accepted", 0, "clean")
    ]


def test_multi_flag_entries_match_individual_checks(spark, awkward_dir):
    def get_ledger_row_ids(query_name: str) -> set[int]:
        rows = run_sql(get_reference_sql(query_name), awkward_dir).to_pylist()
        return {row["row_id"] for row in rows if row.get("side", "ledger") == "ledger"}

    high_risk_ids = {
        row.row_id
        for row in CATALOG["high_risk_transactions"](spark, awkward_dir).collect()
    }
    ids_per_check = [
        *map(get_ledger_row_ids, ["validate_entries", "ledger_only", "duplicate_rows"]),
        high_risk_ids,
    ]
    flags_by_row = {
        row_id: [row_id in ids for ids in ids_per_check]
        for row_id in set().union(*ids_per_check)
    }
    actual_df = CATALOG["multi_flag_entries"](spark, awkward_dir).drop(
        "account_id", "txn_id", "amount"
    )
    assert values(actual_df) == sorted(
        (row_id, *flags, sum(flags))
        for row_id, flags in flags_by_row.items()
        if sum(flags) >= 2
    )
