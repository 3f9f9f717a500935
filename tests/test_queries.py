"""Check that each catalog query with reference SQL returns exactly the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from ledgerlens.operators.skew import PIECE_ROWS
from ledgerlens.queries import CATALOG, get_reference_sql
from tests.compare import assert_same_table, get_executed_plan, run_sql
from tests.conftest import TINY_PIECE_ROWS

STATED_IN_SQL = [name for name in CATALOG if get_reference_sql(name)]

# These queries return rows even for empty input, or iterate until their input is exhausted.
SENSITIVE_TO_EMPTY_INPUT = [
    "accumulate_findings",
    "benford_distribution",
    "benford_excess_amounts",
    "benford_test",
    "fuzzy_one_to_one_assignment",
    "fuzzy_threshold_sweep",
    "matched_count",
    "reconciliation_groups",
    "stream_overdue_entries",
    "upsert_resent_exports",
    "write_findings_report",
]

CASES = [
    *((name, "small_dir") for name in STATED_IN_SQL),
    *((name, "awkward_dir") for name in STATED_IN_SQL),
    *((name, "empty_dir") for name in SENSITIVE_TO_EMPTY_INPUT),
]


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    plan = get_executed_plan(df)
    for operator in "CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython":
        assert operator not in plan
    return df


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a single case leaves most cores idle.

    Every physical plan is checked, and the ``awkward_dir`` cases exercise the hot-key code paths.
    """
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    data_dirs = {tables: request.getfixturevalue(tables) for _, tables in CASES}

    def run_query(name: str, tables: str) -> pa.Table:
        session = spark.newSession()
        if tables == "awkward_dir":
            session.conf.set(PIECE_ROWS, TINY_PIECE_ROWS)
        return assert_scalable_plan(CATALOG[name](session, data_dirs[tables])).toArrow()

    items = (item for item in request.session.items if item.module is request.module)
    selected = [
        (item.callspec.params["name"], item.callspec.params["tables"]) for item in items
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            lambda df: original_checkpoint(assert_scalable_plan(df)),
        )
        yield {case: pool.submit(run_query, *case) for case in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(results, request, name, tables):
    expected = run_sql(get_reference_sql(name), request.getfixturevalue(tables))
    assert expected.num_rows > 0 or tables != "awkward_dir"
    assert_same_table(results[name, tables].result(), expected)
