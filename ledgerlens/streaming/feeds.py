"""Streaming sources over Parquet landing directories, with one subdirectory per table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.books import stack_books
from ledgerlens.sources.tables import TABLES
from ledgerlens.storage import resolve_hadoop_path, move
from ledgerlens.streaming.job import BOOK_FEEDS, StreamJob


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    tables: Sequence[str],
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream one table with its declared schema, or both ``BOOK_FEEDS`` stacked as ``books``.

    Each batch reads the oldest files of each table, up to ``batch_bytes`` but at least one file.
    """
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    reader = spark.readStream.options(recursiveFileLookup=True, **rate_limit)
    streams = [
        reader.schema(TABLES[name]).parquet(f"{feed_dir}/{name}") for name in tables
    ]
    return stack_books(*streams) if tuple(tables) == BOOK_FEEDS else streams[0]


def assign_period(df: DataFrame, order_col: Column, num_periods: int) -> Column:
    """Bucket numeric ``order_col`` into periods 0 to ``num_periods - 1`` of roughly equal size."""
    quantiles = [i / num_periods for i in range(1, num_periods + 1)]
    (bounds,) = df.agg(F.percentile_approx(order_col, quantiles, 100)).first()
    return sum(
        ((order_col > bound).cast("int") for bound in (bounds or [])[:-1]), F.lit(0)
    )


def backfill(
    job: StreamJob,
    history: Sequence[DataFrame],
    order_col: Column,
    num_deliveries: int = 3,
) -> DataFrame:
    """Replay historical data through a new job in ``order_col`` order and return its result.

    ``history`` holds one DataFrame for each of the job's feeds. Rows are delivered to
    ``<job folder>/feed`` one period at a time, and the job runs after each delivery, as it would
    on a nightly schedule. Each delivery is one batch, so a higher ``num_deliveries`` gives
    smaller batches. The job can then continue with live files in the same directory.
    """
    staging_dir = f"{job.folder}/staging"
    feed_dir = f"{job.folder}/feed"
    tables = zip(job.feeds, history, strict=True)
    labelled_dfs = (df.withColumn("feed", F.lit(name)) for name, df in tables)
    history_df = reduce(DataFrame.union, labelled_dfs)
    history_df = history_df.withColumn(
        "delivery", assign_period(history_df, order_col, num_deliveries)
    )
    history_df.write.partitionBy("feed", "delivery").parquet(staging_dir)

    for name in job.feeds:
        fs, hadoop_path = resolve_hadoop_path(job.spark, f"{feed_dir}/{name}")
        fs.mkdirs(hadoop_path)
    for delivery in range(num_deliveries):
        for name in job.feeds:
            staged_path = f"{staging_dir}/feed={name}/delivery={delivery}"
            fs, hadoop_path = resolve_hadoop_path(job.spark, staged_path)
            if fs.exists(hadoop_path):
                move(job.spark, staged_path, f"{feed_dir}/{name}/backfill-{delivery}")
        job.catch_up(read_feed(job.spark, feed_dir, job.feeds))
    return job.read()
