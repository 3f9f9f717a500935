"""A persistent register of findings, updated incrementally across audit runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.operators.findings import dedup_findings
from ledgerlens.operators.skew import null_safe_join
from ledgerlens.schema import FINDING_KEY, FINDINGS_SCHEMA
from ledgerlens.sources.loads import LOAD_NO, LoadTable

REGISTER_SCHEMA = StructType(
    [*FINDINGS_SCHEMA, StructField("first_load", StringType())]
)


class FindingsRegister:
    """An append-only table of distinct findings as first reported, including resolved ones."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = LoadTable(spark, f"{folder}/register", REGISTER_SCHEMA)

    def merge(
        self, findings: DataFrame, load_name: str, order: str = "run_seq"
    ) -> None:
        """Insert new findings, keeping the row with the lowest ``order`` among duplicates.

        The merge is idempotent, so it is safe to retry after an interruption.
        """
        deduplicated = dedup_findings(findings, order)
        new_findings = null_safe_join(
            deduplicated, self.read().select(*FINDING_KEY), FINDING_KEY, "anti"
        )
        self._table.write(
            self._table.next_load(),
            new_findings.withColumn("first_load", F.lit(load_name)),
        )

    def read(self) -> DataFrame:
        return self._table.read().drop(LOAD_NO)
