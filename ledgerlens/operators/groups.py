"""Add group totals and running aggregates to rows, with handling for skewed keys.

A window function needs only one shuffle but processes each group in a single task, so it is only
applied directly to non-skewed groups. Hot keys (see ``skew``) use partial aggregation for totals
and range partitioning for running aggregates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.skew import HotKeys, null_safe_join, get_shuffle_partitions
from ledgerlens.storage import checkpoint


class Running(NamedTuple):
    """A running aggregate whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column) -> "Running":
        return cls(value, F.sum, lambda a, b: F.coalesce(a + b, a, b))

    @classmethod
    def min(cls, value: Column) -> "Running":
        return cls(value, F.min, F.least)


def _running_aggregates_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggs: dict[str, Running],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()}
    )


def _running_aggregates_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggs: dict[str, Running],
    hot_keys: HotKeys,
) -> DataFrame:
    """Compute running aggregates over a few large groups.

    The rows are range-partitioned into slices. Each slice is aggregated independently, then merged
    with the aggregate of all preceding slices.
    """
    num_slices = get_shuffle_partitions(df.sparkSession)
    if hot_keys.table is None:
        num_slices = min(num_slices, sum(hot_keys.pieces.values()))
    # Checkpoint so that both consumers below see the same sampled range boundaries.
    sliced = checkpoint(
        df.repartitionByRange(num_slices, *keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_keys = [*keys, "_slice"]
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = sliced.groupBy(*slice_keys).agg(
        *(
            agg.aggregate(agg.aggregate(agg.value))
            .over(preceding)
            .alias(f"_carried_{name}")
            for name, agg in aggs.items()
        )
    )
    partials = _running_aggregates_by_window(
        sliced.repartitionById(num_slices, "_slice"), slice_keys, order, aggs
    )
    merged_cols = {
        name: agg.merge(F.col(f"_carried_{name}"), F.col(name))
        for name, agg in aggs.items()
    }
    if hot_keys.table is None:
        # Slices are sorted ranges, so this broadcasts at most one row per key plus one per slice.
        prefix_totals = F.broadcast(prefix_totals)
    return (
        null_safe_join(partials, prefix_totals, slice_keys)
        .withColumns(merged_cols)
        .select(*df.columns, *aggs)
    )


@dataclass(frozen=True)
class Groups:
    """Rows split by key into non-skewed (``ordinary``) and skewed (``hot``) groups.

    Non-skewed groups need only one shuffle, regardless of how many aggregates are chained.
    """

    keys: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_keys: HotKeys | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        sample_from: DataFrame | None = None,
        skewed: bool = True,
    ) -> "Groups":
        """Group ``df`` by ``keys``, treating nulls as equal. See ``lookup`` for sampling."""
        (hot_keys,) = HotKeys.find(
            keys, df if sample_from is None else sample_from, skewed=skewed
        )
        if not hot_keys:
            return cls(hot_keys.keys, df)
        marked = hot_keys.mark(df)
        return cls(
            hot_keys.keys,
            marked.where("_pieces = 1").drop("_pieces"),
            marked.where("_pieces > 1").drop("_pieces"),
            hot_keys,
        )

    def _apply(
        self,
        ordinary_fn: Callable[[DataFrame], DataFrame],
        hot_fn: Callable[[DataFrame], DataFrame],
    ) -> "Groups":
        return replace(
            self,
            ordinary=ordinary_fn(self.ordinary),
            hot=None if self.hot is None else hot_fn(self.hot),
        )

    def with_totals(self, **totals: Column) -> "Groups":
        """Add aggregates over each row's whole group."""
        window = Window.partitionBy(*self.keys)

        def add_window_totals(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {name: total.over(window) for name, total in totals.items()}
            )

        def join_group_totals(df: DataFrame) -> DataFrame:
            agg_exprs = [total.alias(name) for name, total in totals.items()]
            return self.hot_keys.attach(df, df.groupBy(*self.keys).agg(*agg_exprs))

        return self._apply(add_window_totals, join_group_totals)

    def with_running(self, order: Sequence[Column | str], **aggs: Running) -> "Groups":
        """Add running aggregates over the current and preceding rows, sorted by ``order``."""
        return self._apply(
            lambda df: _running_aggregates_by_window(df, self.keys, order, aggs),
            lambda df: _running_aggregates_by_slice(
                df, self.keys, order, aggs, self.hot_keys
            ),
        )

    def where(self, condition: Column | str) -> "Groups":
        return self._apply(
            lambda df: df.where(condition), lambda df: df.where(condition)
        )

    def rows(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )
