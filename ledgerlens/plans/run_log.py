"""A persistent log of audit runs, with the start time, duration and status of each."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from ledgerlens.functions.times import utc_now
from ledgerlens.schema import build_schema
from ledgerlens.sources.loads import LOAD_NO, LoadTable

logger = logging.getLogger(__name__)

RUN_LOG_SCHEMA = build_schema(
    audit_ts=TimestampNTZType(),
    status=StringType(),
    error=StringType(),
    rows_read=LongType(),
    invalid_rows=LongType(),
    reported_by_rules=LongType(),
    reported_total=LongType(),
    started_ts=TimestampNTZType(),
    generated_ts=TimestampNTZType(),
    duration_seconds=DoubleType(),
)


class RunLog:
    """The table ``<folder>/runs``, with one record for every run that wrote to ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = LoadTable(spark, f"{folder}/runs", RUN_LOG_SCHEMA)

    @contextmanager
    def recording(self) -> Iterator[dict[str, object]]:
        """Time a run and log the metrics it adds to the yielded record, even if the run fails."""
        record: dict[str, object] = {"started_ts": utc_now()}
        start_time = time.monotonic()
        try:
            yield record
        except BaseException as error:
            try:
                self._add(
                    record, start_time, "failed", f"{type(error).__name__}: {error}"
                )
            except Exception:
                logger.exception("Could not log the failed run")
            raise
        self._add(record, start_time, "completed")

    def _add(
        self, record: dict, start_time: float, status: str, error: str | None = None
    ) -> None:
        record.update(
            status=status, error=error, duration_seconds=time.monotonic() - start_time
        )
        string_values = {
            name: str(value) for name, value in record.items() if value is not None
        }
        columns = [
            F.lit(string_values.get(field.name)).cast(field.dataType)
            for field in RUN_LOG_SCHEMA
        ]
        single_row_df = self._table.spark.range(0, 1, numPartitions=1)
        self._table.write(
            self._table.next_load(),
            single_row_df.select(columns).toDF(*RUN_LOG_SCHEMA.names),
        )

    def read(self) -> DataFrame:
        """Return all records with a 1-based ``run_no``. Wall-clock timestamps are in UTC."""
        run_no = (F.col(LOAD_NO) + 1).cast("int")
        return self._table.read().select(run_no.alias("run_no"), *RUN_LOG_SCHEMA.names)
