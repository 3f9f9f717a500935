"""Row indexing and column pass-through helpers for operators. DataFrame functions only."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.storage import checkpoint, checkpoint_and_count

# ``monotonically_increasing_id`` uses this many low bits for the row, the rest for the partition.
ROW_BITS = 33

MAX_BROADCAST_IDS = 1_000_000


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a consecutive 0-based index in ``order_by`` order, and its row count.

    The sort is range-partitioned on all ``order_by`` columns, so a skewed leading key is spread
    across many tasks. Only one count per partition is collected. Spark samples ``df`` for the
    range bounds, so it should be cheap to compute twice.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_col = F.shiftright(index_col, ROW_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_col).count().collect())
    sizes = [
        counts.get(partition_id, 0)
        for partition_id in range(max(counts, default=0) + 1)
    ]
    offsets = ", ".join(
        f"{start_index - (partition_id << ROW_BITS)}L"
        for partition_id, start_index in enumerate(accumulate(sizes[:-1], initial=0))
    )
    return sorted_df.withColumn(
        index_col, F.col(index_col) + F.expr(f"array({offsets})")[partition_col]
    ), sum(sizes)


def materialize_with_row_key(df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    """Checkpoint ``df`` as ``(row_key, row)``, dropping columns that ``output_cols`` will replace.

    The key distinguishes duplicate rows, and the struct prevents name collisions with an
    operator's columns.
    """
    row_struct = F.struct("*").alias("row")
    return checkpoint(
        df.drop(*output_cols).select(
            F.monotonically_increasing_id().alias("row_key"), row_struct
        )
    )


def join_results_by_row_key(
    keyed_df: DataFrame, results: DataFrame, output_cols: Sequence[str]
) -> DataFrame:
    """Join the ``output_cols`` of ``results`` onto the rows from ``materialize_with_row_key``."""
    return keyed_df.join(results.select("row_key", *output_cols), "row_key").select(
        "row.*", *output_cols
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Checkpoint a table of IDs and, if it is small, broadcast it to avoid shuffling the texts."""
    checkpointed, count = checkpoint_and_count(ids)
    return F.broadcast(checkpointed) if count <= MAX_BROADCAST_IDS else checkpointed


def int_div(dividend: Column | str, divisor: int) -> Column:
    """Apply integer division, which unlike ``/`` is exact for any long."""
    return F.call_function("div", dividend, F.lit(divisor))
