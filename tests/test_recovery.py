"""Test that stored tables and streaming jobs recover from failures and handle out-of-order data."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerlens.operators.skew import HotKeys
from ledgerlens.plans.intake import CurrentRecordsTable
from ledgerlens.plans.register import FindingsRegister
from ledgerlens.queries import get_reference_sql
from ledgerlens.queries.period import AUDIT_TIME
from ledgerlens.sources import loads
from ledgerlens.sources.loads import LOAD_NO, HistoryTable, LoadTable
from ledgerlens.sources.tables import (
    TABLES,
    read_exports,
    read_findings_log,
    read_table,
)
from ledgerlens.streaming.alerts import DuplicateAlerts, FuzzyMatcher, OverdueAlerts
from ledgerlens.streaming.feeds import read_feed
from ledgerlens.streaming.intake import EntryIntake, ExportAuditor
from ledgerlens.streaming.job import StreamJob
from ledgerlens.streaming.monitors import FindingsMonitor, IdStatusMonitor
from tests.compare import assert_same_table, run_sql
from tests.rows import (
    to_arrow_table,
    timestamp_at,
    entry,
    read_stored_rows,
    make_txn_id,
    values,
)


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopping_in(table: str, unmarked: bool) -> Iterator[None]:
    """Fail a job after it writes a load of ``table``, removing ``_SUCCESS`` if ``unmarked``."""
    original_write = LoadTable.write

    def write_then_fail(self: LoadTable, load_no: int, df) -> None:
        original_write(self, load_no, df)
        if Path(self.path).name == table:
            if unmarked:
                Path(self.path, f"{LOAD_NO}={load_no}", "_SUCCESS").unlink()
            raise SimulatedFailure("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(LoadTable, "write", write_then_fail)
        with pytest.raises(
            (SimulatedFailure, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def write_feed_files(job: StreamJob, *tables: list[dict]) -> None:
    for name, rows in zip(job.feeds, tables, strict=True):
        feed_dir = Path(job.folder, "feed", name)
        feed_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(feed_dir.iterdir()))
        pq.write_table(
            to_arrow_table(rows, TABLES[name]), feed_dir / f"{file_index}.parquet"
        )


def catch_up(job: StreamJob) -> None:
    job.catch_up(read_feed(job.spark, f"{job.folder}/feed", job.feeds))


@pytest.mark.parametrize(
    ("make_job", "query", "table", "unmarked"),
    [
        (
            partial(EntryIntake, as_of=AUDIT_TIME),
            "stream_ingest_entries",
            "accepted",
            False,
        ),
        (IdStatusMonitor, "stream_reconcile_by_id", "current", False),
        (DuplicateAlerts, "stream_duplicate_alerts", "alerts", True),
        (OverdueAlerts, "stream_overdue_entries", "uncleared", False),
        (FuzzyMatcher, "stream_fuzzy_matches", "rows", False),
    ],
)
def test_stream_recovers_from_failure_with_lagging_bank_feed(
    spark, awkward_dir, tmp_path, make_job, query, table, unmarked
):
    job = make_job(spark, str(tmp_path))
    ledger, bank = (
        sorted(
            read_stored_rows(awkward_dir, name),
            key=lambda row: (row["received_ts"], row["row_id"]),
        )
        for name in job.feeds
    )
    write_feed_files(job, ledger[:300], bank[:130])
    catch_up(job)
    write_feed_files(job, ledger[300:], bank[130:])
    with stopping_in(table, unmarked):
        catch_up(job)

    restarted = make_job(spark, str(tmp_path))
    catch_up(restarted)
    assert_same_table(restarted.read(), run_sql(get_reference_sql(query), awkward_dir))


def test_duplicate_alerts_resume_from_changelog_and_write_only_snapshots(
    spark, tmp_path
):
    def get_state_suffixes(version: int) -> set[str]:
        files = (tmp_path / "progress/state").rglob(f"{version}.*")
        return {file.suffix for file in files} - {".crc"}

    null_entry = partial(entry, amount=None, description=None, txn_ts=None)
    job = DuplicateAlerts(spark, str(tmp_path))
    write_feed_files(job, [entry(1), null_entry(2)], [entry(1)])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DuplicateAlerts, "state_settings", StreamJob.state_settings)
        catch_up(job)
    write_feed_files(job, [null_entry(3), entry(4, description="")], [])
    catch_up(job)
    write_feed_files(job, [entry(5), entry(5), null_entry(6)], [null_entry(2)])
    catch_up(job)

    assert [get_state_suffixes(version) for version in (1, 2, 3)] == [
        {".changelog"},
        {".zip"},
        {".zip"},
    ]
    assert values(job.read(), "side", "row_id", "first_row_id", "copy_no") == [
        ("ledger", 3, 2, 2),
        ("ledger", 5, 1, 2),
        ("ledger", 5, 1, 3),
        ("ledger", 6, 2, 3),
    ]


def test_duplicate_alerts_clean_up_local_state_stores_after_catch_up(spark, tmp_path):
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.sc().conf())
    )
    existing_stores = set(local_dir.glob("StateStoreId*"))
    job = DuplicateAlerts(spark, str(tmp_path))
    write_feed_files(job, [entry(1), entry(2)], [])
    catch_up(job)
    assert set(local_dir.glob("StateStoreId*")) <= existing_stores
    assert values(job.read(), "row_id", "first_row_id") == [(2, 1)]


def test_duplicate_alerts_sample_for_hot_keys_only_when_a_group_is_large(
    spark, tmp_path, monkeypatch, tiny_pieces
):
    original_find, skewed_flags = HotKeys.find, []

    def find_spy(keys, *dfs, skewed):
        skewed_flags.append(skewed)
        return original_find(keys, *dfs, skewed=skewed)

    monkeypatch.setattr(HotKeys, "find", find_spy)
    null_entries = [
        entry(row_id, amount=None, description=None, txn_ts=None)
        for row_id in range(1, 31)
    ]
    job = DuplicateAlerts(spark, str(tmp_path))
    for rows in [], null_entries[:1], null_entries[1:3], null_entries[3:]:
        write_feed_files(job, rows, [])
        catch_up(job)
    assert skewed_flags == [False, False, False, True]
    alerts = values(job.read(), "row_id", "first_row_id", "copy_no")
    assert alerts == [(row_id, 1, row_id) for row_id in range(2, 31)]


def test_export_audit_is_unaffected_by_late_arriving_older_files(
    spark, awkward_dir, tmp_path
):
    read_lines = partial(read_table, spark, awkward_dir, "export_lines")
    job = ExportAuditor(spark, str(tmp_path), read_lines, AUDIT_TIME)
    files = read_stored_rows(awkward_dir, "export_files")
    write_feed_files(job, files[::2])
    catch_up(job)
    before = values(job.read())

    write_feed_files(job, files[1::2])
    with stopping_in("findings", unmarked=False):
        catch_up(job)
    assert values(job.read()) == before
    catch_up(job)
    assert_same_table(
        job.read(), run_sql(get_reference_sql("stream_audit_exports"), awkward_dir)
    )


def test_findings_monitor_keeps_first_logged_text_when_it_arrives_last(
    spark, awkward_dir, tmp_path
):
    job = FindingsMonitor(spark, str(tmp_path))
    findings_log = sorted(
        read_stored_rows(awkward_dir, "prior_findings"),
        key=lambda row: row["finding_id"],
    )
    for batch in findings_log[250:], findings_log[:250]:
        write_feed_files(job, batch)
        catch_up(job)
    assert_same_table(
        job.read(), run_sql(get_reference_sql("stream_findings_register"), awkward_dir)
    )


def test_overdue_alert_fires_after_deadline_and_is_not_retracted(spark, tmp_path):
    job = OverdueAlerts(spark, str(tmp_path))
    write_feed_files(
        job,
        [entry(1, make_txn_id(1)), entry(2, make_txn_id(2))],
        [entry(1, make_txn_id(3), received_ts=timestamp_at(48))],
    )
    catch_up(job)
    assert job.read().isEmpty()

    write_feed_files(
        job,
        [],
        [
            entry(2, make_txn_id(2), received_ts=timestamp_at(48)),
            entry(3, received_ts=timestamp_at(48, 1)),
        ],
    )
    catch_up(job)
    assert values(job.read(), "row_id", "deadline_ts") == [(1, timestamp_at(48))]

    late_rows = [
        entry(3, make_txn_id(3), received_ts=timestamp_at(1)),
        entry(4, make_txn_id(4), received_ts=timestamp_at(1)),
    ]
    write_feed_files(
        job, late_rows, [entry(4, make_txn_id(1), received_ts=timestamp_at(99))]
    )
    catch_up(job)
    assert values(job.read(), "row_id") == [(1,), (4,)]


def test_latest_skips_upserts_before_snapshot(spark, tmp_path):
    def make_updates(load_no: int):
        return spark.range(load_no, load_no + 2).selectExpr(
            "id", f"{load_no} AS version"
        )

    table = LoadTable(
        spark, str(tmp_path), make_updates(0).schema.toNullable(), snapshot_every=2
    )
    for load_no in 0, 1, 2, 2, 3:
        table.upsert(load_no, make_updates(load_no), ["id"])
    latest = table.latest(["id"])
    assert values(latest, "id", "version") == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    assert {Path(file).parent.name for file in latest.inputFiles()} == {
        "load_no=2",
        "load_no=3",
    }


def test_register_merge_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    register = FindingsRegister(spark, str(tmp_path))
    findings_log = read_findings_log(spark, awkward_dir)
    with stopping_in("register", unmarked=True):
        register.merge(findings_log, "stopped", "finding_id")
    assert register.read().isEmpty()

    for load_name in "first", "again":
        register.merge(findings_log, load_name, "finding_id")
    assert values(register.read().select("first_load").distinct()) == [("first",)]
    expected = run_sql(get_reference_sql("write_findings_report"), awkward_dir)
    assert_same_table(register.read().drop("first_load"), expected)


def test_export_upsert_handles_out_of_order_files_replays_and_failures(
    spark, awkward_dir, tmp_path
):
    table = CurrentRecordsTable(spark, str(tmp_path))
    files, lines = read_exports(spark, awkward_dir)
    table.apply(files.where("file_id >= 30"), lines)
    before = values(table.read())

    with stopping_in("records", unmarked=False):
        table.apply(files, lines)
    assert values(table.read()) == before
    table.apply(files, lines)
    assert_same_table(
        table.read(), run_sql(get_reference_sql("upsert_resent_exports"), awkward_dir)
    )


def test_job_uses_rocksdb_state_store_and_processes_backlog_in_micro_batches(
    spark, tmp_path
):
    session = spark.newSession()
    job = IdStatusMonitor(session, str(tmp_path))
    for row_id in range(3):
        write_feed_files(job, [entry(row_id, make_txn_id(1))], [])
    query = job.start(
        read_feed(session, f"{job.folder}/feed", job.feeds, batch_bytes=1)
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert "RocksDB" not in session.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert values(job.read(), "ledger_rows") == [(3,)]


def test_history_compaction_limits_directories_read_after_replay(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(loads, "LOADS_PER_MERGE", 3)
    table = HistoryTable(spark, f"{tmp_path}/rows", spark.range(0).schema)
    for load_no in [*range(9), 8, 9, 10, 11, 12]:
        history = table.extend(load_no, spark.range(load_no, load_no + 1), "id")
        assert values(history) == [(i, i) for i in range(load_no + 1)]
    assert len({Path(file).parent for file in history.inputFiles()}) == 3
