"""Base class and helpers for streaming jobs with checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources.loads import LoadTable

BOOK_FEEDS = ("ledger_entries", "bank_entries")

MAX_IN_FILTER_VALUES = 1000

ROCKSDB_CONF_PREFIX = "spark.sql.streaming.stateStore.rocksdb"

# Keys are never evicted, so the state store must be able to spill to disk.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{ROCKSDB_CONF_PREFIX}.changelogCheckpointing.enabled": "true",
}


def prune_by_values(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Push an ``IN`` filter on ``column`` down to the Parquet scan to skip unneeded data.

    ``values_df`` must contain distinct integers. If there are more than
    ``MAX_IN_FILTER_VALUES``, ``df`` is returned unfiltered.
    """
    literals = [
        str(value) for (value,) in values_df.limit(MAX_IN_FILTER_VALUES + 1).collect()
    ]
    if len(literals) > MAX_IN_FILTER_VALUES:
        return df
    return df.where(f"{column} IN ({', '.join(literals) or 'NULL'})")


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint under one directory.

    Each micro-batch writes the load numbered by its batch ID and reads only earlier loads. Spark
    replays an unfinished batch with the same ID and rows, so a job can be stopped at any point
    and restarted from the same directory without losing or duplicating data.

    Attributes:
        feeds: The input tables. Ledger and bank entries arrive as one ``books`` DataFrame.
        batch_bytes: Soft limit on the bytes read from each feed per batch, so that a backlog is
            processed incrementally; ``None`` if a delivery must not be split across batches.
    """

    feeds: tuple[str, ...] = BOOK_FEEDS
    batch_bytes: int | None = 64 << 30
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(
        self,
        name: str,
        schema: StructType | str,
        table_cls: type[LoadTable] = LoadTable,
    ) -> LoadTable:
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return table_cls(self.spark, f"{self.folder}/{name}", table_schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of ``transform`` output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def state_settings(self, long_running: bool) -> dict[str, str]:
        """Return the state store defaults, applied unless the session overrides them."""
        return ROCKSDB_STATE_STORE_CONF

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, by default, until caught up.

        State is kept in RocksDB unless the session configures another provider.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        conf = stream_df.sparkSession.conf
        defaults = self.state_settings(bool(interval))
        unset_keys = [key for key in defaults if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, defaults[key])
        try:
            # The query copies the session config on start, so it is safe to restore afterwards.
            return (
                self.transform(stream_df)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/progress")
                .foreachBatch(self.store)
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in unset_keys:
                conf.unset(key)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()
