"""Test scan pushdown, shuffles and sorts in physical plans, and checkpoint locations."""

from types import SimpleNamespace

import pytest

from ledgerlens.books import stack_books
from ledgerlens.operators.duplicates import duplicate_findings
from ledgerlens.operators.id_matching import orphan_rows
from ledgerlens.queries import CATALOG
from ledgerlens.sources.tables import read_bank, read_stacked_books, read_ledger
from ledgerlens.storage import CHECKPOINT_DIR, new_work_dir, get_checkpoint_dir
from tests.compare import get_executed_plan
from tests.rows import make_books, entry, values


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "EqualTo(amount,0.0000)" in get_executed_plan(
        CATALOG["zero_bank_amounts"](spark, small_dir)
    )
    benford_plan = get_executed_plan(CATALOG["benford_findings"](spark, small_dir))
    assert "ReadSchema: struct<amount:decimal(18,4)>" in benford_plan


def test_id_matching_uses_single_shuffle(spark, small_dir):
    for name in "fuzzy_residuals", "one_to_one_id_matching":
        assert get_executed_plan(CATALOG[name](spark, small_dir)).count("Exchange") == 1


def test_duplicate_detection_sorts_by_timestamp_first(spark):
    duplicates = duplicate_findings(make_books(spark, [entry(1), entry(2)], [entry(1)]))
    assert get_executed_plan(duplicates).count("Sort [txn_ts") == 2
    assert values(duplicates, "finding_type", "copies") == [("Duplicate in Ledger", 2)]


def test_tables_bucketed_by_id_are_matched_without_shuffle(spark, small_dir, tmp_path):
    for name, read_fn in ("ledger", read_ledger), ("bank", read_bank):
        writer = read_fn(spark, small_dir).write.bucketBy(4, "txn_id")
        writer.saveAsTable(f"bucketed_{name}", path=str(tmp_path / name))
    orphans = orphan_rows(
        stack_books(spark.table("bucketed_ledger"), spark.table("bucketed_bank"))
    )
    assert "Exchange" not in get_executed_plan(orphans)
    assert values(orphans) == values(orphan_rows(read_stacked_books(spark, small_dir)))


def test_work_dirs_are_under_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/1234"
    )
    session = SimpleNamespace(
        conf={CHECKPOINT_DIR: "hdfs:///shared/"}, sparkContext=context
    )
    assert new_work_dir(session, "audit").startswith("hdfs:///shared/audit-")


def test_cluster_does_not_fall_back_to_local_temp_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
