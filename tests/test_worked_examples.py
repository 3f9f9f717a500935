"""Edge-case tests for catalog queries, using small inputs and hand-computed expected results."""

from collections.abc import Callable
from datetime import date, datetime

import pytest

from ledgerlens.queries import CATALOG
from tests.rows import timestamp_at, entry, make_txn_id, values, write_tables


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    def run_query(name: str, ledger=(), bank=(), **tables) -> list[tuple]:
        data_dir = write_tables(
            tmp_path, ledger_entries=ledger, bank_entries=bank, **tables
        )
        return values(CATALOG[name](spark, data_dir))

    return run_query


def make_finding(
    finding_id: int, run_no: int, txn_id: str, amount=1, severity="High"
) -> dict:
    labels = {"finding_type": "Bank Only", "severity": severity, "notes": ""}
    return {
        **entry(0, txn_id, amount),
        "finding_id": finding_id,
        "run_no": run_no,
        **labels,
    }


def test_reconciliation_groups_link_transitively_by_amount_and_description(run):
    ledger = [
        entry(5, None, 70, "Rent"),
        entry(3, None, 30, "Acme invoice", timestamp_at(119)),
    ]
    ledger += [
        entry(9, None, 70, "Too early", timestamp_at(0, -1)),
        entry(8, make_txn_id(1), 70, "Has its ID"),
    ]
    bank = [
        entry(1, None, 70, "ACME INVOICES", timestamp_at(48)),
        entry(2, None, 29, "invoice acme", timestamp_at(99)),
    ]
    bank += [entry(4, None, 70, "Rent", account_id=2), entry(6, make_txn_id(1))]
    members = [("bank", 1), ("bank", 2), ("ledger", 3), ("ledger", 5)]
    assert run("reconciliation_groups", ledger, bank) == [
        (*m, 3, 2, 2, 1, False) for m in members
    ]


def test_near_duplicate_clusters_are_transitive(run):
    ledger = [
        entry(7),
        entry(2, description="SALES", txn_ts=timestamp_at(48)),
        entry(4, txn_ts=timestamp_at(96)),
    ]
    ledger += [
        entry(5, txn_ts=timestamp_at(144, 1)),
        entry(1, amount=99),
        entry(0, account_id=2),
    ]
    assert run("near_duplicate_clusters", ledger) == [
        (n, 2, 3, 1, 100, n == 7) for n in (2, 4, 7)
    ]


def test_item_is_open_at_each_month_end_until_cleared(run):
    month_end_ts = datetime(2024, 10, 31, 23, 59, 59, 999999)
    ledger = [
        entry(1, make_txn_id(1), 10, txn_ts=month_end_ts),
        entry(2, None, 5, txn_ts=month_end_ts),
    ]
    bank = [entry(1, make_txn_id(1), 10, txn_ts=datetime(2024, 12, 1), account_id=2)]
    bank += [entry(2, make_txn_id(2), -7, txn_ts=datetime(2024, 12, 31))]
    assert run("month_end_open_items", ledger, bank) == [
        (date(2024, 10, 31), 1, "ledger", 1, 10, 1, 1),
        (date(2024, 11, 30), 1, "ledger", 1, 10, 0, 1),
        (date(2024, 12, 31), 1, "bank", 1, 7, 1, 0),
    ]


def test_aging_bucket_bounds_are_inclusive(run):
    as_of = datetime(2025, 1, 1)
    day_30 = datetime(2024, 12, 2)
    day_31 = datetime(2024, 12, 1, 23)
    day_90 = datetime(2024, 10, 3)
    day_91 = datetime(2024, 10, 2)
    future_ts = datetime(2025, 1, 1, 1)
    ledger = [
        entry(n, txn_ts=ts)
        for n, ts in enumerate([as_of, day_31, day_90, day_91, future_ts, None])
    ]
    ledger += [entry(7, make_txn_id(1), -5, txn_ts=day_30), entry(8, make_txn_id(2))]
    assert [
        row[2:] for row in run("unmatched_aging", ledger, [entry(1, make_txn_id(2))])
    ] == [
        ("0-30", 2, 1, 105, day_30),
        ("31-60", 1, 1, 100, day_31),
        ("61-90", 1, 1, 100, day_90),
        ("future", 1, 1, 100, future_ts),
        ("over_90", 1, 1, 100, day_91),
        ("undated", 1, 1, 100, None),
    ]


def test_settlement_lags_are_floored_in_output_but_compared_unrounded(run):
    cleared_timestamps = [
        timestamp_at(-72),
        timestamp_at(-72, 1),
        timestamp_at(0, -1),
        timestamp_at(48),
        timestamp_at(48, 1),
        None,
        timestamp_at(900),
    ]
    bank = [
        entry(n, make_txn_id(n), txn_ts=ts, account_id=2)
        for n, ts in enumerate(cleared_timestamps)
    ]
    ledger = [*(entry(n, make_txn_id(n)) for n in range(7)), entry(7, make_txn_id(6))]
    assert run("settlement_lag_by_account", ledger, bank) == [
        (1, 5, 2, -1, 172_800, 172_800)
    ]


def test_daily_balance_difference_accumulates(run):
    ledger = [
        entry(1),
        entry(2, amount=None, txn_ts=timestamp_at(24, -1)),
        entry(3, txn_ts=None),
    ]
    bank = [entry(1, amount=-20), entry(2, amount=90, txn_ts=timestamp_at(24))]
    assert run("daily_balance_reconciliation", ledger, bank) == [
        (1, date(2024, 3, 1), 2, 1, 100, -20, 120, 120),
        (1, date(2024, 3, 2), 0, 1, 0, 90, -90, 30),
    ]


def test_reports_only_matched_ids_with_differences(run):
    ledger = [entry(n, make_txn_id(n)) for n in range(1, 5)]
    bank = [
        entry(0, make_txn_id(1), 40, txn_ts=timestamp_at(48)),
        entry(1, make_txn_id(1), 60, txn_ts=timestamp_at(900)),
    ]
    bank += [
        entry(2, make_txn_id(2), -100, txn_ts=timestamp_at(48, 1)),
        entry(3, make_txn_id(3), txn_ts=timestamp_at(0, -1)),
    ]
    bank += [entry(4, make_txn_id(4), txn_ts=None, account_id=2)]
    assert [
        (row[0], *row[5:]) for row in run("matched_id_differences", ledger, bank)
    ] == [
        (make_txn_id(2), True, True, False, False),
        (make_txn_id(3), False, False, True, False),
        (make_txn_id(4), False, False, False, True),
    ]


def test_one_to_one_matching_pairs_rows_in_timestamp_order(run):
    ledger = [
        entry(1, make_txn_id(1), txn_ts=None),
        entry(2, make_txn_id(1), txn_ts=timestamp_at(5)),
        entry(3, make_txn_id(1)),
    ]
    bank = [
        entry(8, make_txn_id(1)),
        entry(7, make_txn_id(1)),
        entry(9, make_txn_id(1), 99),
        entry(6),
    ]
    actual = run("one_to_one_id_matching", [*ledger, entry(4)], bank)
    assert [
        (ledger_row_id, bank_row_id, status)
        for ledger_row_id, bank_row_id, *_, status in actual
    ] == [
        (None, 6, "unmatched"),
        (None, 9, "unmatched"),
        (1, None, "surplus"),
        (2, 8, "paired"),
        (3, 7, "paired"),
        (4, None, "unmatched"),
    ]


def test_overpayment_is_capped_at_booked_duplicates(run):
    ledger = [entry(n, make_txn_id(n // 2), 10 + n // 2) for n in range(6)]
    bank = [
        *(entry(n, make_txn_id(0), 10) for n in range(3)),
        entry(3, make_txn_id(1), 11),
        entry(4, make_txn_id(2), 99),
    ]
    assert run("duplicates_cleared_by_bank", ledger, bank) == [
        (0, 10, 2, 3, "cleared_repeatedly", 10),
        (2, 11, 2, 1, "cleared_once", 0),
        (4, 12, 2, 0, "not_cleared", 0),
    ]


def test_scorecard_evaluates_each_account_independently(run):
    ledger = [entry(1, make_txn_id(1)), entry(2, make_txn_id(1))]
    ledger += [entry(3, None, 5, "Rent"), entry(4, None, 6, "Tax")]
    bank = [entry(1, make_txn_id(1), -100, account_id=2), entry(2, None, 0, "RENT")]
    assert run("account_scorecard", ledger, bank) == [
        (1, 4, 1, 2, 0, 1, 206, 1, 0, 1, False),
        (2, 0, 1, 0, 1, 0, 100, 0, 0, 0, False),
    ]


def test_reconciliation_statement_explains_full_balance_difference(run):
    ledger = [
        entry(1, make_txn_id(1), 100),
        entry(2, make_txn_id(2), 20),
        entry(3, None, 3),
        entry(4, make_txn_id(4), 40),
    ]
    bank = [
        entry(1, make_txn_id(1), 99),
        entry(2, make_txn_id(3), -8),
        entry(3, None, None),
    ]
    bank += [
        entry(4, make_txn_id(4), 40, account_id=2),
        entry(5, make_txn_id(1), 5, account_id=2),
    ]
    assert run("reconciliation_statement", ledger, bank) == [
        (1, 163, -20, -8, -3, -40, -1, 91),
        (2, 0, 0, 0, 0, 45, 0, 45),
    ]


def test_top_findings_rank_first_occurrences_by_absolute_amount(run):
    findings = [
        make_finding(4, 1, "a", 30, "Low"),
        make_finding(9, 2, "a", 30),
        make_finding(2, 1, "b", -30),
    ]
    findings += [make_finding(7, 1, "c", 40), make_finding(1, 1, "d", None)]
    assert [
        (*row[1:4], row[5], *row[7:])
        for row in run("top_findings", prior_findings=findings)
    ] == [
        (1, 7, "c", 40, "High", 0.4),
        (2, 2, "b", -30, "High", 0.7),
        (3, 4, "a", 30, "Low", 1.0),
    ]


def test_each_run_is_compared_with_previous_available_run(run):
    occurrences = [(1, "a"), (1, "a"), (1, "b"), (4, "a"), (4, "c"), (9, "b")]
    findings = [
        make_finding(finding_id, *occurrence)
        for finding_id, occurrence in enumerate(occurrences)
    ]
    assert run("findings_run_changes", prior_findings=findings) == [
        (1, "Bank Only", 2, 0, 0, 0),
        (4, "Bank Only", 1, 1, 0, 1),
        (9, "Bank Only", 0, 0, 1, 2),
    ]


def test_resent_export_reports_record_changes_and_ignores_formatting(run):
    original_lines = [
        "Date,Amount,Description,Transaction_ID",
        "2024-01-05,10,same,",
        "2024-01-05,2,edited,",
    ]
    resent_lines = [
        "Amount,Date,Description,Transaction_ID",
        '10.00,2024-01-05T00:00:00,"same",N/A',
    ]
    lines_by_file = {
        9: original_lines[:1],
        2: [*original_lines, *["2024-01-05,1,twice,"] * 2],
        3: [*resent_lines, "3,2024-01-05,edited,", "1,2024-01-05,twice,"],
    }
    file_metadata = {"audit_id": 1, "side": "bank", "file_name": "bank.csv"}
    files = [
        {**file_metadata, "file_id": file_id, "received_ts": timestamp_at(file_id != 9)}
        for file_id in lines_by_file
    ]
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id in lines_by_file
        for line_no, text in enumerate(lines_by_file[file_id], 1)
    ]
    changes = run("resent_export_changes", export_files=files, export_lines=lines)
    assert [row[4:] for row in changes] == [
        (1, "twice", 2, 3, 2, 1, "recounted"),
        (2, "edited", 2, 3, 1, 0, "removed"),
        (3, "edited", 2, 3, 0, 1, "added"),
    ]


def test_findings_are_aggregated_by_payee(run):
    ledger = [
        entry(1, make_txn_id(1), 10, "Harlow Quinby"),
        entry(2, make_txn_id(2), 20, "Harlow Quinby 4471"),
    ]
    ledger += [
        entry(3, make_txn_id(3), 40, "Harlow Qiunby"),
        entry(4, make_txn_id(4), 80, "Marlin Okoro"),
    ]
    ledger += [
        entry(5, make_txn_id(5), 160, "Marlin Okoro"),
        entry(6, make_txn_id(6), 1, "***"),
    ]
    bank = [
        entry(1, make_txn_id(5), 160, "MARLIN OKORO"),
        entry(2, make_txn_id(9), -7, "QUINBY HARLOW"),
    ]
    assert run("findings_by_payee", ledger, bank) == [
        (None, "Ledger Only", 1, 1),
        ("harlow quinby", "Bank Only", 1, 7),
        ("harlow quinby", "Ledger Only", 3, 70),
        ("marlin okoro", "Ledger Only", 1, 80),
    ]
