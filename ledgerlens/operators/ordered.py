"""Ordered aggregations over groups of any size: as-of aggregates and exact quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.groups import Groups, Running
from ledgerlens.storage import checkpoint


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    skewed: bool = True,
    **aggregates: Running,
) -> DataFrame:
    """For each probe row, aggregate the events with the same ``keys`` up to its ``position``.

    Both DataFrames need ``keys``, ``position`` and ``row_id``. ``aggregates`` read columns unique
    to ``events`` and are null if no event precedes the probe. Probes and events are sorted into
    one timeline, so the cost scales with their combined row count, not the number of pairs.
    """
    timeline = events.withColumn("_is_probe", F.lit(False)).unionByName(
        probes.withColumn("_is_probe", F.lit(True)), allowMissingColumns=True
    )
    return (
        Groups.of(checkpoint(timeline) if skewed else timeline, keys, skewed=skewed)
        .with_running(["position", "_is_probe", "row_id"], **aggregates)
        .rows()
        .where("_is_probe")
        .select(*probes.columns, *aggregates)
    )


def rank_distinct_values(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Rank the distinct non-null values of each group in ascending order.

    ``copies`` is the value's row count, ``rank`` the cumulative row count including that value,
    and ``n`` the group size. Aggregate the result with ``percentiles``.
    """
    value_counts = checkpoint(
        df.where(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("copies"))
    )
    groups = Groups.of(value_counts, by).with_totals(n=F.sum("copies"))
    return groups.with_running([value_col], rank=Running.sum(F.col("copies"))).rows()


def percentiles(value_col: str, percents: Mapping[str, int]) -> list[Column]:
    """Build nearest-rank percentile aggregates over the output of ``rank_distinct_values``.

    Each returns the value at position ``ceil(n * percent / 100)``.
    """
    return [
        F.min(
            F.when(F.col("rank") * 100 >= F.col("n") * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    ]
