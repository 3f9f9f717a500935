"""Streaming jobs that append alerts or matches as soon as their input rows arrive.

Per-key state is kept in streaming aggregations, whose updates are emitted in the same
micro-batch as the new rows. Each batch joins the two using the same skew-resistant operators
as a full audit, so no single stateful call has to process all rows for a key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.books import BANK, has_id, is_ledger, when_side
from ledgerlens.config import MatchSettings
from ledgerlens.functions.text import has_words
from ledgerlens.functions.times import hours
from ledgerlens.operators.duplicates import DUPLICATE_KEY
from ledgerlens.operators.groups import Groups, Running
from ledgerlens.operators.risk import RiskModel, extract_risk_features
from ledgerlens.operators.similar import AllPairsLinks
from ledgerlens.operators.skew import lookup, piece_rows
from ledgerlens.sources.loads import LOAD_NO, HistoryTable
from ledgerlens.storage import checkpoint, checkpoint_and_count
from ledgerlens.streaming.job import ROCKSDB_CONF_PREFIX, StreamJob, prune_by_values


class DuplicateAlerts(StreamJob):
    """Alerts on each row that duplicates one received earlier in the same book."""

    output_mode = "update"
    keys = (*DUPLICATE_KEY, "side")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.alerts = self.table(
            "alerts",
            "side string, row_id long, txn_id string, amount decimal(18,4), "
            "received_ts timestamp_ntz, first_row_id long, copy_no long",
        )

    def state_settings(self, long_running: bool) -> dict[str, str]:
        return {
            **super().state_settings(long_running),
            # Nearly every row adds a key. Catch-up runs write a snapshot instead of a changelog,
            # which the next run would have to replay key by key.
            f"{ROCKSDB_CONF_PREFIX}.changelogCheckpointing.enabled": str(
                long_running
            ).lower(),
            # Later runs cannot reuse a catch-up run's stores, so unload them to free executor disk.
            "spark.sql.streaming.stateStore.unloadOnCommit": str(
                not long_running
            ).lower(),
            # Tracking row counts for progress metrics would cost an extra lookup per key.
            f"{ROCKSDB_CONF_PREFIX}.trackTotalNumberOfRows": "false",
        }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        first_id = F.min_by("row_id", F.struct("received_ts", "row_id"))
        groups_df = stream_df.groupBy(*self.keys).agg(
            F.count("*").alias("size"), first_id.alias("first")
        )
        entries_df = stream_df.select(*self.keys, "row_id", "txn_id", "received_ts")
        return entries_df.unionByName(
            groups_df.where("size > 1"), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Group sizes are already known, so sample for skew only if a hot key is possible.
        is_large = F.col("size") > piece_rows(batch_df.sparkSession)
        batch_df, large_group_count = checkpoint_and_count(
            batch_df, is_large.cast("int")
        )
        # Group sizes include this batch, so number the new rows backwards from the latest.
        latest_first = [F.desc("received_ts"), F.desc("row_id")]
        numbered_df = (
            Groups.of(batch_df, self.keys, skewed=large_group_count > 0)
            .with_totals(copies=F.max("size"), first_row_id=F.max("first"))
            .where("copies > 1 AND size IS NULL")
            .with_running(latest_first, from_last=Running.sum(F.lit(1)))
            .rows()
            .withColumn("copy_no", F.expr("copies - from_last + 1"))
        )
        self.alerts.write(batch_id, numbered_df.where("copy_no > 1"))

    def read(self) -> DataFrame:
        return self.alerts.read().drop(LOAD_NO)


class OverdueAlerts(StreamJob):
    """Alerts when a ledger row's ID does not appear in the bank feed by its deadline.

    The clock is the latest ``received_ts`` in the bank feed, which must arrive in that order. A
    ledger row stays pending across batches until its ID appears or the clock passes its
    deadline. The two feeds do not need to be synchronized.
    """

    # A partial delivery would advance the clock past rows that have not been read yet.
    batch_bytes = None
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, grace_hours: int = 48):
        super().__init__(spark, folder)
        self.grace_hours = grace_hours
        entry_ddl = (
            "row_id long, txn_id string, account_id long, amount decimal(18,4), "
            "deadline_ts timestamp_ntz"
        )
        self.clock = self.table("clock", "last_ts timestamp_ntz")
        self.uncleared = self.table("uncleared", f"{entry_ddl}, overdue boolean")
        self.alerts = self.table("alerts", entry_ddl)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        bank_received_ts = when_side(BANK, "received_ts")
        bank_times_df = stream_df.groupBy("txn_id").agg(
            F.min(bank_received_ts).alias("first_ts"),
            F.max(bank_received_ts).alias("last_ts"),
        )
        deadline = F.col("received_ts") + hours(self.grace_hours)
        ledger_df = stream_df.where(is_ledger() & has_id()).withColumn(
            "deadline_ts", deadline
        )
        return ledger_df.select(*self.alerts.schema.names).unionByName(
            bank_times_df.where("first_ts IS NOT NULL"), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        delivery_times_df = batch_df.select("last_ts").union(
            self.clock.read_load(batch_id - 1)
        )
        self.clock.write(
            batch_id, delivery_times_df.agg(F.max("last_ts").alias("last_ts"))
        )
        is_overdue = F.col("deadline_ts") < self.clock.read_load(batch_id).scalar()

        pending_df = self.uncleared.read_load(batch_id - 1).where("overdue IS NOT TRUE")
        new_ledger_df = batch_df.where("first_ts IS NULL").drop("first_ts", "last_ts")
        ledger_df = new_ledger_df.unionByName(pending_df.drop("overdue"))
        bank_times_df = batch_df.where("first_ts IS NOT NULL").select(
            "txn_id", "first_ts"
        )
        joined_df = lookup(ledger_df, bank_times_df, ["txn_id"], "left")
        uncleared_df = joined_df.where("first_ts IS NULL OR first_ts > deadline_ts")
        self.uncleared.write(batch_id, uncleared_df.withColumn("overdue", is_overdue))
        self.alerts.write(batch_id, self.uncleared.read_load(batch_id).where("overdue"))

    def read(self) -> DataFrame:
        return self.alerts.read().drop(LOAD_NO)


class FuzzyMatcher(StreamJob):
    """Matches rows that have no ID on account, date and description.

    Earlier rows are kept in a history table, which each batch prunes to the days it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: MatchSettings = MatchSettings(),
    ):
        super().__init__(spark, folder)
        self.settings = settings
        self.waiting = self.table(
            "rows",
            "side string, row_id long, account_id long, txn_ts timestamp_ntz, description string, "
            "received_ts timestamp_ntz, day int",
            HistoryTable,
        )
        self.pairs = self.table(
            "pairs",
            "ledger_row_id long, bank_row_id long, account_id long, score int, "
            "known_ts timestamp_ntz",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        candidates_df = stream_df.where(~has_id() & F.isnotnull("txn_ts") & has_words())
        return candidates_df.withColumn(
            "day", F.unix_date(F.col("txn_ts").cast("date"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = self.waiting.extend(batch_id, batch_df, "day")
        is_new = F.col(LOAD_NO) == batch_id
        # Join new ledger rows to all bank rows, and old ledger rows to new bank rows only.
        join_flags = F.when(is_ledger(), F.array(is_new)).otherwise(
            F.when(is_new, F.lit([True, False])).otherwise(F.lit([True]))
        )
        day = F.col("day")
        margin = self.settings.window_days + 1
        days_df = history_df.where(is_new).select(
            F.explode(F.sequence(day - margin, day + margin))
        )
        candidates_df = prune_by_values(history_df, "day", days_df.distinct())
        pairs_df = AllPairsLinks.find(
            candidates_df.withColumn("ledger_is_new", F.explode(join_flags)),
            self.settings,
            by=["account_id", "ledger_is_new"],
            carry=["received_ts"],
        ).pairs()
        known_ts = F.greatest("ledger_received_ts", "bank_received_ts")
        self.pairs.write(batch_id, pairs_df.withColumn("known_ts", known_ts))

    def read(self) -> DataFrame:
        return self.pairs.read().drop(LOAD_NO)


class RiskAlerts(StreamJob):
    """Alerts on rows flagged as anomalous by the ``RiskModel`` saved in the job directory."""

    feeds = ("ledger_entries",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.model = RiskModel.load(spark, folder)
        self.alerts = self.table(
            "alerts",
            "row_id long, amount decimal(18,4), hour_of_day int, score double, cut double",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.model.flag(extract_risk_features(stream_df)).withColumn(
            "cut", F.lit(self.model.cut)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.write(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.alerts.read().drop(LOAD_NO)
