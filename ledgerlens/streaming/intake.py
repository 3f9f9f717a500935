"""Streaming ingestion jobs that validate entries and audit file pairs as they arrive."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.config import LENIENT, AuditConfig
from ledgerlens.functions.money import sum_amounts
from ledgerlens.functions.times import hours
from ledgerlens.operators.skew import lookup
from ledgerlens.operators.validation import validate_inputs
from ledgerlens.plans.file_audits import AUDIT_KEY, audit_files
from ledgerlens.schema import ENTRIES, EXPORT_FILES_SCHEMA, FINDINGS_SCHEMA
from ledgerlens.sources.exports import get_latest_files
from ledgerlens.sources.loads import LOAD_NO, HistoryTable
from ledgerlens.storage import checkpoint
from ledgerlens.streaming.job import StreamJob, prune_by_values

# A row is late if it is received more than this many hours after its transaction time.
LATE_HOURS = 48


class EntryIntake(StreamJob):
    """Writes each ledger and bank row once, as accepted or as quarantined with failure reasons.

    If ``as_of`` is not set, each batch is validated against its processing time.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime | None = None):
        super().__init__(spark, folder)
        self.as_of = as_of
        entry_ddl = f"side string, {ENTRIES.toDDL()}"
        self.accepted = self.table("accepted", entry_ddl)
        self.quarantine = self.table(
            "quarantine",
            f"{entry_ddl}, reasons array<struct<column_name string, rule string>>",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, invalid_df = validate_inputs(batch_df, self.as_of or datetime.now())
        self.accepted.write(batch_id, valid_df)
        self.quarantine.write(batch_id, invalid_df)

    def read(self) -> DataFrame:
        """Return control totals by book and received date."""
        accepted_df = self.accepted.read().withColumn("accepted", F.lit(True))
        quarantined_df = (
            self.quarantine.read().drop("reasons").withColumn("accepted", F.lit(False))
        )
        is_accepted = F.col("accepted")
        is_late = F.col("received_ts") > F.col("txn_ts") + hours(LATE_HOURS)
        return (
            accepted_df.union(quarantined_df)
            .groupBy("side", F.col("received_ts").cast("date").alias("received_day"))
            .agg(
                F.count_if(is_accepted).alias("accepted_rows"),
                F.count_if(~is_accepted).alias("quarantined_rows"),
                sum_amounts(F.when(is_accepted, F.col("amount"))).alias(
                    "accepted_amount"
                ),
                F.count_if(is_accepted & is_late).alias("late_rows"),
            )
        )


class ExportAuditor(StreamJob):
    """Audits a file pair once both files have arrived, and again whenever either is replaced.

    A file's lines must be stored before the file appears in the feed. ``read_lines`` is called
    for every batch to pick up lines written after the job started.
    """

    feeds = ("export_files",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_lines: Callable[[], DataFrame],
        as_of: datetime | None = None,
        config: AuditConfig = LENIENT,
    ):
        super().__init__(spark, folder)
        self.read_lines = read_lines
        self.as_of = as_of
        self.config = config
        self.arrivals = self.table("arrivals", EXPORT_FILES_SCHEMA, HistoryTable)
        self.findings = self.table(
            "findings",
            StructType([StructField("audit_id", LongType()), *FINDINGS_SCHEMA]),
        )
        self.verdicts = self.table(
            "verdicts",
            "audit_id long, ledger_file_id long, bank_file_id long, ledger_errors long, "
            "bank_errors long, id_warnings long, verdict string",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = self.arrivals.extend(batch_id, batch_df, "audit_id")
        latest_df = get_latest_files(history_df)
        changed_df = latest_df.join(
            history_df.where(F.col(LOAD_NO) == batch_id), "file_id", "semi"
        )
        files_df = checkpoint(latest_df.join(changed_df, AUDIT_KEY, "semi"))
        lines_df = prune_by_values(
            self.read_lines(), "file_id", files_df.select("file_id")
        )
        as_of = self.as_of or datetime.now()
        audits = audit_files(
            files_df, lines_df, as_of, config=self.config, score_risk=False
        )
        self.findings.write(batch_id, audits.report)
        self.verdicts.write(batch_id, audits.gate)

    def read(self) -> DataFrame:
        """Return the findings for each audit's latest verdict."""
        join_keys = [*AUDIT_KEY, LOAD_NO]
        latest_df = self.verdicts.latest(AUDIT_KEY).select(*join_keys)
        findings_df = lookup(
            self.findings.read(),
            latest_df,
            join_keys,
            "semi",
            spread=FINDINGS_SCHEMA.names,
        )
        return findings_df.drop(LOAD_NO)
