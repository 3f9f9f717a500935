"""Finding types and the operators that build reports from findings."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import sum_absolute_amounts
from ledgerlens.schema import FINDING_COLUMNS, FINDING_KEY, TRANSACTION_COLUMNS


class Kind(NamedTuple):
    """The labels a check assigns to its findings. Use a Column for labels that vary by row."""

    finding_type: Column | str
    severity: Column | str
    notes: Column | str

    def unless(self, condition: Column, other: "Kind") -> "Kind":
        """Return the labels of ``other`` where ``condition`` is true, otherwise these labels."""
        label_pairs = zip(self, other)
        return Kind(
            *(F.when(condition, alt).otherwise(default) for default, alt in label_pairs)
        )


# The type, severity and note of each kind of finding, as they appear in the report.
LEDGER_ONLY = Kind(
    "Ledger Only", "High", "Transaction in ledger but not in bank statement"
)
BANK_ONLY = Kind("Bank Only", "High", "Transaction in bank but not in ledger")
LEDGER_UNMATCHED = Kind(
    "Ledger Unmatched",
    "Medium",
    "No matching bank transaction found within date window",
)
LEDGER_DUPLICATE = Kind(
    "Duplicate in Ledger", "Medium", "Potential duplicate transaction in ledger"
)
BANK_DUPLICATE = Kind(
    "Duplicate in Bank", "Medium", "Potential duplicate transaction in bank"
)
ZERO_AMOUNT = Kind("Zero Bank Amount", "Low", "Bank transaction with zero amount")
BENFORD_ANOMALY = Kind(
    "Benford Anomaly",
    "High",
    "Possible data manipulation or error in ledger amounts (p=%.4f)",
)
HIGH_RISK = Kind(
    "High Risk Transaction",
    "High",
    "Transaction flagged as anomalous by Isolation Forest",
)


def is_kind(*kinds: Kind) -> Column:
    return F.col("finding_type").isin([kind.finding_type for kind in kinds])


def to_findings(df: DataFrame, kind: Kind, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Convert flagged transactions to findings, with ``keep_cols`` as the leading columns."""
    labels = {name: F.lit(label) for name, label in kind._asdict().items()}
    return df.withColumns(labels).select(*keep_cols, *FINDING_COLUMNS)


def union_findings(
    *dfs: DataFrame, previous: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Union the findings of several checks without deduplicating.

    ``run_seq`` is 0 for the ``previous`` findings and 1 for the new ones, so that
    ``dedup_findings`` keeps the earlier occurrence. If ``previous`` is a log with a
    ``finding_id``, that column is retained to order the earlier occurrences.
    """

    def with_run_seq(df: DataFrame, run_seq: int, *extra_cols: str) -> DataFrame:
        return df.select(
            *by, *FINDING_COLUMNS, F.lit(run_seq).alias("run_seq"), *extra_cols
        )

    run_dfs = [with_run_seq(df, 1) for df in dfs]
    if previous is not None:
        run_dfs.append(with_run_seq(previous, 0, *_log_order(previous)))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), run_dfs)


def _log_order(findings: DataFrame) -> list[str]:
    return ["finding_id"] if "finding_id" in findings.columns else []


def dedup_findings(
    findings: DataFrame, order_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate findings, keeping the severity and notes with the lowest ``order_col``.

    Duplicates have the same type, ID, time, amount and description, compared null-safely. If
    ``findings`` has a ``finding_id``, ties in ``order_col`` are broken by the lowest one.
    """
    sort_cols = dict.fromkeys([order_col, *_log_order(findings)])
    return (
        findings.groupBy(*by, *FINDING_KEY)
        .agg(F.min(F.struct(*sort_cols, "severity", "notes")).alias("first"))
        .select(
            *by, *FINDING_KEY, "first.severity", "first.notes", f"first.{order_col}"
        )
    )


def findings_summary(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count findings and sum their absolute amounts, rounded to cents, per type and severity."""
    return report.groupBy(*by, "finding_type", "severity").agg(
        F.count("*").alias("finding_count"),
        F.bround(sum_absolute_amounts(), 2).cast("decimal(28,2)").alias("total_amount"),
    )


def findings_rollup(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up counts and amounts by type (``level`` 1), severity (2) and description (3)."""
    rollup_cols = ["finding_type", "severity", "description"]
    grouping_sets = [[*by, *rollup_cols[:depth]] for depth in (1, 2, 3)]
    level = 3 - F.grouping("severity") - F.grouping("description")
    return (
        report.groupingSets(grouping_sets, *by, *rollup_cols)
        .agg(
            level.cast("int").alias("level"),
            F.count("*").alias("finding_count"),
            sum_absolute_amounts().alias("total_amount"),
        )
        .select(*by, "level", *rollup_cols, "finding_count", "total_amount")
    )


def top_findings(report: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the largest findings per type, with their cumulative share of the type's total.

    Ties are broken by the lowest ``finding_id``. Spark limits each partition to ``top_n`` rows per
    type before the shuffle, so a dominant type does not send all of its findings to one task.
    """
    with_amount = report.where(F.col("amount").isNotNull())
    by_amount = Window.partitionBy("finding_type").orderBy(
        F.abs("amount").desc(), "finding_id"
    )
    totals = with_amount.groupBy("finding_type").agg(
        sum_absolute_amounts().alias("type_total")
    )
    share = F.try_divide(
        F.col("covered").cast("double"), F.col("type_total").cast("double")
    )
    return (
        with_amount.withColumn("place", F.row_number().over(by_amount))
        .where(F.col("place") <= top_n)
        .withColumn("covered", F.sum(F.abs("amount")).over(by_amount))
        .join(totals, "finding_type")
        .select(
            "finding_type",
            "place",
            "finding_id",
            *TRANSACTION_COLUMNS,
            "severity",
            share.alias("cumulative_share"),
        )
    )


def findings_run_changes(findings_log: DataFrame) -> DataFrame:
    """Count new, carried-over, reopened and cleared findings per run and type.

    Each run is compared with the preceding ``run_no`` present in the log.
    """
    history_window = Window.partitionBy(*FINDING_KEY).orderBy("run_no")
    occurrence_counts = (
        findings_log.select(*FINDING_KEY, "run_no")
        .distinct()
        .select(
            "finding_type",
            "run_no",
            F.lag("run_no").over(history_window).alias("seen_before"),
            F.lead("run_no").over(history_window).alias("seen_next"),
        )
        .groupBy("finding_type", "run_no", "seen_before", "seen_next")
        .count()
    )

    run_numbers = findings_log.agg(F.sort_array(F.collect_set("run_no"))).scalar()
    run_index = F.array_position(F.col("runs"), F.col("run_no")).cast("int") - 1
    previous_run = F.get("runs", run_index - 1)
    next_run = F.get("runs", run_index + 1)
    status = (
        F.when(F.col("seen_before").isNull(), "new")
        .when(F.col("seen_before") == previous_run, "carried")
        .otherwise("reopened")
    )
    cleared_run = F.when(~F.col("seen_next").eqNullSafe(next_run), next_run)
    changes = F.stack(F.lit(2), "run_no", status, cleared_run, F.lit("cleared"))
    return (
        occurrence_counts.withColumn("runs", run_numbers)
        .select("finding_type", "count", changes.alias("run_no", "change"))
        .where(F.col("run_no").isNotNull())
        .groupBy("run_no", "finding_type")
        .agg(
            *(
                F.sum(
                    F.when(F.col("change") == change, F.col("count")).otherwise(0)
                ).alias(f"{change}_count")
                for change in ("new", "carried", "reopened", "cleared")
            )
        )
    )
