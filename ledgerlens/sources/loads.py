"""Parquet tables partitioned by load number, with idempotent writes for restartable jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.storage import resolve_hadoop_path, write_output

LOAD_NO = "load_no"

LOADS_PER_MERGE = 32


@dataclass(frozen=True)
class LoadTable:
    """A table with one partition per load, ``<path>/load_no=<n>``.

    Each load writes only its own partition, which becomes visible once it has a ``_SUCCESS``
    marker. Partial loads are therefore never read, retries are idempotent, and the cost of an
    update scales with the changed rows, not the table size. Concurrent writers are not supported.

    Attributes:
        snapshot_every: For upsert tables, the number of loads between full snapshots. Partitions
            older than the latest snapshot are no longer read and can be expired.
    """

    spark: SparkSession
    path: str
    schema: StructType
    snapshot_every: int | None = None

    def _completed(self, pattern: str = "*") -> list[int]:
        """Return the completed load numbers in ascending order."""
        fs, marker_glob = resolve_hadoop_path(
            self.spark, f"{self.path}/{LOAD_NO}={pattern}/_SUCCESS"
        )
        markers = fs.globStatus(marker_glob)
        partitions = (
            marker.getPath().getParent().getName() for marker in markers or ()
        )
        return sorted(
            int(partition.removeprefix(f"{LOAD_NO}=")) for partition in partitions
        )

    def next_load(self) -> int:
        return max(self._completed(), default=-1) + 1

    def write(self, load_no: int, rows: DataFrame) -> None:
        output_df = rows.selectExpr(*self.schema.names).to(self.schema)
        write_output(output_df, f"{self.path}/{LOAD_NO}={load_no}")

    def _scan(self, loads: Sequence[int]) -> DataFrame:
        schema = StructType([*self.schema, StructField(LOAD_NO, LongType())])
        reader = self.spark.read.schema(schema)
        if not loads:
            return reader.parquet().limit(0)
        partitions = (f"{self.path}/{LOAD_NO}={load}" for load in loads)
        return reader.option("basePath", self.path).parquet(*partitions)

    def read(self, before: int | None = None) -> DataFrame:
        """Read completed loads with their ``load_no``, optionally only those below ``before``."""
        return self._scan(
            [load for load in self._completed() if before is None or load < before]
        )

    def read_load(self, load_no: int) -> DataFrame:
        """Read a single load, returning an empty DataFrame if it is incomplete."""
        return self._scan(self._completed(str(load_no))).drop(LOAD_NO)

    def _newest(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in keys]
        latest_record = F.max_by(F.struct(*value_cols, LOAD_NO), LOAD_NO).alias(
            "newest"
        )
        latest_df = rows.groupBy(*keys).agg(latest_record).select(*keys, "newest.*")
        return latest_df.select(*self.schema.names, LOAD_NO)

    def _since_snapshot(self, before: int | None = None) -> DataFrame:
        loads = [load for load in self._completed() if before is None or load < before]
        last_snapshot = max(filter(self._is_snapshot, loads), default=0)
        return self._scan([load for load in loads if load >= last_snapshot])

    def _is_snapshot(self, load_no: int) -> bool:
        return self.snapshot_every is not None and load_no % self.snapshot_every == 0

    def upsert(self, load_no: int, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates_df`` (one row per key). Snapshot loads also rewrite unchanged keys."""
        if load_no > 0 and self._is_snapshot(load_no):
            load_df = updates_df.select(
                *self.schema.names, F.lit(load_no).alias(LOAD_NO)
            )
            updates_df = self._newest(
                self._since_snapshot(before=load_no).union(load_df), keys
            )
        self.write(load_no, updates_df)

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, by load number."""
        return self._newest(self._since_snapshot(), keys)


class HistoryTable(LoadTable):
    """A table of consecutive loads starting at 0, read in full by every batch.

    Compaction is tiered: every ``LOADS_PER_MERGE`` loads are merged into one directory, the same
    number of those into the next tier, and so on. A history of any length thus spans a few
    directories whose paths are known without listing. Compacted loads are no longer read and can
    be expired.
    """

    def _merged(self, size: int, start: int) -> str:
        return f"{self.path}-merged/{size}/{start}"

    def _spans(self, start: int, end: int, size: int) -> DataFrame:
        """Read the loads in ``[start, end)`` from directories of ``size`` loads each."""
        if size == 1 or start == end:
            return self._scan(range(start, end))
        paths = (
            self._merged(size, first_load) for first_load in range(start, end, size)
        )
        return self.spark.read.schema(self._scan([]).schema).parquet(*paths)

    def extend(self, load_no: int, rows: DataFrame, order: str) -> DataFrame:
        """Append a load and return all loads through it. Files are sorted by column ``order``."""
        self.write(load_no, rows.sortWithinPartitions(order))
        end, size, tier_dfs = load_no + 1, 1, []
        while end % (next_size := size * LOADS_PER_MERGE) == 0:
            merged_df = self._spans(end - next_size, end, size).orderBy(
                order, *self.schema.names
            )
            write_output(merged_df, self._merged(next_size, end - next_size))
            size = next_size
        while end:
            start = end - end % (size * LOADS_PER_MERGE)
            tier_dfs.append(self._spans(start, end, size))
            end, size = start, size * LOADS_PER_MERGE
        return reduce(DataFrame.union, tier_dfs)
