"""Stateful streaming aggregations that upsert each update into a table."""

from abc import ABC
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import BenfordSettings
from ledgerlens.functions.digits import leading_digit
from ledgerlens.functions.times import truncate_to_month
from ledgerlens.operators.benford import digit_counts, with_test_result
from ledgerlens.operators.id_matching import compute_id_status
from ledgerlens.schema import FINDING_KEY
from ledgerlens.sources.loads import LOAD_NO, LoadTable
from ledgerlens.streaming.job import StreamJob

BATCHES_PER_SNAPSHOT = 100


class Monitor(StreamJob, ABC):
    """A streaming aggregation. Partial aggregation before the shuffle avoids hot-key skew."""

    output_mode = "update"
    keys: tuple[str, ...]
    columns: str

    @property
    def current(self) -> LoadTable:
        return replace(
            self.table("current", self.columns), snapshot_every=BATCHES_PER_SNAPSHOT
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.current.upsert(batch_id, batch_df, self.keys)

    def read(self) -> DataFrame:
        return self.current.latest(self.keys).drop(LOAD_NO)


class IdStatusMonitor(Monitor):
    """Maintains the current match status of each transaction ID."""

    keys = ("txn_id",)
    columns = (
        "txn_id string, ledger_rows long, bank_rows long, ledger_total decimal(28,4), "
        "bank_total decimal(28,4), match_status string, matched_ts timestamp_ntz"
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return compute_id_status(stream_df)


class BenfordMonitor(Monitor):
    """Maintains the Benford test result for each accounting month."""

    feeds = ("ledger_entries",)
    keys = ("txn_month",)
    columns = (
        "txn_month date, n long, statistic double, p_value double, anomalous boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: BenfordSettings = BenfordSettings(),
    ):
        super().__init__(spark, folder)
        self.settings = settings

    def transform(self, stream_df: DataFrame) -> DataFrame:
        rule = self.settings.digit_rule
        eligible_df = stream_df.where(
            F.col("txn_ts").isNotNull() & leading_digit("amount", rule).isNotNull()
        )
        counts_df = digit_counts(
            eligible_df.withColumn("txn_month", truncate_to_month("txn_ts")),
            rule,
            self.keys,
        )
        return with_test_result(counts_df, self.settings)


class FindingsMonitor(Monitor):
    """Deduplicates findings, tracking each one's occurrence count and first and last run."""

    feeds = ("prior_findings",)
    keys = FINDING_KEY
    columns = (
        "finding_type string, txn_id string, txn_ts timestamp_ntz, amount decimal(18,4), "
        "description string, severity string, notes string, first_run int, last_run int, "
        "times_logged long"
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        first_finding = F.min(F.struct("finding_id", "severity", "notes"))
        return stream_df.groupBy(*self.keys).agg(
            first_finding["severity"].alias("severity"),
            first_finding["notes"].alias("notes"),
            F.min("run_no").alias("first_run"),
            F.max("run_no").alias("last_run"),
            F.count("*").alias("times_logged"),
        )
