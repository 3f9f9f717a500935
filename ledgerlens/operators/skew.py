"""Skew-aware joins that salt hot keys.

Accounting data is naturally skewed: placeholder IDs, the main account, recurring descriptions. The
salted joins first detect hot keys from a small sample. If there are none, they use a plain join.
Otherwise, only rows with hot keys are salted and spread over more tasks. Sampling affects only the
partitioning, never the result. Callers that already know there are no hot keys can pass
``skewed=False`` to skip sampling.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import SHUFFLE_PARTITIONS
from ledgerlens.storage import checkpoint

# A key with more rows than this setting is split into salt buckets of about that size.
PIECE_ROWS = "spark.ledgerlens.pieceRows"
DEFAULT_PIECE_ROWS = 10_000

# Steps that hold their input in Python memory load at most this many buckets' worth of rows.
PIECES_IN_MEMORY = 25

SAMPLES_PER_PIECE = 20
MAX_PIECES = 65_536

# Caps everything collected or broadcast in this module. Overflow hot keys stay in a DataFrame.
MAX_LISTED_KEYS = 10_000

# Salt buckets for looking up overflow hot keys, each of which holds under 1/10,000 of the rows.
UNLISTED_PARTS = 16


def piece_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(PIECE_ROWS, str(DEFAULT_PIECE_ROWS)))


def get_max_rows_in_memory(spark: SparkSession) -> int:
    """Return the maximum number of rows to pass to a single Python UDF call."""
    return PIECES_IN_MEMORY * piece_rows(spark)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def group_for_python_udf(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group rows with a fixed partition count, since AQE coalesces by bytes, not by UDF cost."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys).groupBy(
        *keys
    )


@dataclass(frozen=True)
class HotKeys:
    """The keys of a DataFrame that have too many rows for one task.

    Attributes:
        pieces: The largest hot keys, as ``{key hash: salt bucket count}``.
        table: All hot keys, checkpointed, if there are too many to collect to the driver.
    """

    keys: tuple[str, ...]
    pieces: dict[int, int]
    table: DataFrame | None = None

    @classmethod
    def find(
        cls, keys: Sequence[str], *dfs: DataFrame, skewed: bool = True
    ) -> list["HotKeys"]:
        """Sample all ``dfs`` in one job and return the hot keys of each."""
        if not skewed:
            return [cls(tuple(keys), {}) for _ in dfs]
        bucket_size = piece_rows(dfs[0].sparkSession)
        fraction = min(1.0, SAMPLES_PER_PIECE / bucket_size)
        samples = [
            df.select(*keys)
            .sample(fraction, seed=0)
            .select(F.lit(index).alias("frame"), F.xxhash64(*keys).alias("key"))
            for index, df in enumerate(dfs)
        ]
        num_buckets = F.least(
            F.ceil(F.count("*") / (fraction * bucket_size)), F.lit(MAX_PIECES)
        )
        hot_keys = (
            reduce(DataFrame.union, samples)
            .groupBy("frame", "key")
            .agg(num_buckets.alias("pieces"))
            .where("pieces > 1")
        )
        top_keys = hot_keys.orderBy(F.desc("pieces")).limit(MAX_LISTED_KEYS).collect()
        table = checkpoint(hot_keys) if len(top_keys) == MAX_LISTED_KEYS else None
        return [
            cls(
                tuple(keys),
                {row.key: row.pieces for row in top_keys if row.frame == index},
                (
                    None
                    if table is None
                    else table.where(F.col("frame") == index).drop("frame")
                ),
            )
            for index in range(len(dfs))
        ]

    def __bool__(self) -> bool:
        return bool(self.pieces) or self.table is not None

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``_pieces``, the salt bucket count for each row's key (1 unless the key is hot)."""
        if not self:
            return rows.withColumn("_pieces", F.lit(1).cast("long"))
        schema = pa.schema({"_key": pa.int64(), "_pieces": pa.int64()})
        top_keys = pa.table(
            [list(self.pieces), list(self.pieces.values())], schema=schema
        )
        top_keys_df = rows.sparkSession.createDataFrame(top_keys)
        key_hash = F.xxhash64(*self.keys)
        num_buckets = F.col("_pieces")
        marked = rows.join(
            F.broadcast(top_keys_df), key_hash == F.col("_key"), "left"
        ).drop("_key")
        if self.table is not None:
            # Rows matched by the broadcast need no lookup; join them on a row hash to avoid skew.
            row_hash = F.xxhash64(*rows.columns)
            all_salts = F.explode(F.sequence(F.lit(0), F.lit(UNLISTED_PARTS - 1)))
            salted_keys = self.table.toDF("_key", "_unlisted").withColumn(
                "_part", all_salts
            )
            same_key = F.when(num_buckets.isNull(), key_hash).otherwise(
                row_hash
            ) == F.col("_key")
            same_salt = F.pmod(row_hash, F.lit(UNLISTED_PARTS)) == F.col("_part")
            marked = marked.join(salted_keys, same_key & same_salt, "left")
            num_buckets = F.coalesce(num_buckets, "_unlisted")
        return marked.withColumn("_pieces", F.coalesce(num_buckets, F.lit(1))).drop(
            "_key", "_unlisted", "_part"
        )

    def attach(self, rows: DataFrame, per_key: DataFrame) -> DataFrame:
        """Null-safe join the hot-key ``rows`` to ``per_key``, which has one row per key."""
        if self.table is None:
            return null_safe_join(rows, F.broadcast(per_key), self.keys)
        rows = self.scatter(rows, rows.columns, "_salt")
        per_key = self.replicate(per_key, "_salt")
        return null_safe_join(rows, per_key, [*self.keys, "_salt"]).drop("_salt")

    def scatter(
        self, rows: DataFrame, spread: Sequence[str], salt_col: str
    ) -> DataFrame:
        """Assign each row to one salt bucket. Hashing keeps task retries deterministic."""
        salt = F.pmod(F.xxhash64(*spread), F.col("_pieces"))
        return self.mark(rows).withColumn(salt_col, salt).drop("_pieces")

    def replicate(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        return self.mark(rows).withColumn(salt_col, all_salts).drop("_pieces")


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Reject mismatched join key types, which hash differently and would break salting."""
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"join key {key} has different types on the two sides")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread: Sequence[str] = ("row_id",),
    sample_from: DataFrame | None = None,
    skewed: bool = True,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with few rows per key.

    Args:
        how: ``inner``, ``left``, ``semi`` or ``anti``.
        spread: Columns of ``rows`` hashed to compute the salt. They should vary within a key.
        sample_from: A cheaper DataFrame with the same keys, sampled when ``rows`` is expensive.
    """
    _require_same_types(rows, table, on)
    (hot_keys,) = HotKeys.find(
        on, rows if sample_from is None else sample_from, skewed=skewed
    )
    if not hot_keys:
        return rows.join(table, list(on), how)
    rows = hot_keys.scatter(rows, spread, "_salt")
    table = hot_keys.replicate(table, "_salt")
    return rows.join(table, [*on, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_spread: Sequence[str],
    right_spread: Sequence[str],
    skewed: bool = True,
) -> DataFrame:
    """Inner join two DataFrames, either of which may have hot keys.

    Each hot key is split into tiles, one per pair of left and right salt buckets. A filter on the
    result is pushed into the join condition, so pairs that fail it are never materialised.
    """
    _require_same_types(left, right, on)
    left_hot_keys, right_hot_keys = HotKeys.find(on, left, right, skewed=skewed)
    salt_cols = []
    if left_hot_keys:
        salt_cols.append("_left_salt")
        left = left_hot_keys.scatter(left, left_spread, "_left_salt")
        right = left_hot_keys.replicate(right, "_left_salt")
    if right_hot_keys:
        salt_cols.append("_right_salt")
        left = right_hot_keys.replicate(left, "_right_salt")
        right = right_hot_keys.scatter(right, right_spread, "_right_salt")
    return left.join(right, [*on, *salt_cols]).drop(*salt_cols)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping only the left side's join key columns."""
    aliases = {key: f"_right_{key}" for key in on}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
