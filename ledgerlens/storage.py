"""Helpers for checkpointing intermediate results and safely overwriting job outputs."""

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Glob matching the files left by a complete or partial Spark write.
SPARK_OUTPUT_FILES = "{part-*,_SUCCESS,_temporary,__magic*}"

# Sibling directories that hold an output's staged replacement and its previous versions.
PENDING, SUPERSEDED = "_pending", "_superseded"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, which must be accessible to all executors.

    Only local sessions may leave it unset; they fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgerlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path in shared storage, for jobs without an output directory."""
    return f"{get_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a path from ``new_work_dir`` and delete it on exit."""
    path = new_work_dir(spark, name)
    try:
        yield path
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so they survive executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_count(
    rows: DataFrame, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Return a checkpoint and its row count, or the sum of ``weight``, without an extra job."""
    observation = Observation()
    total = F.count("*") if weight is None else F.sum(weight)
    checkpointed_df = checkpoint(rows.observe(observation, total.alias("total")))
    return checkpointed_df, observation.get["total"] or 0


def checkpoint_iteration(rows: DataFrame, weight: Column) -> tuple[DataFrame, int]:
    """Run ``checkpoint_and_count`` for one loop iteration, discarding plan statistics.

    Spark estimates the size of a join as the product of its inputs, and a regular checkpoint
    retains that estimate. In iterative self-joins, its digit count grows exponentially until it
    exhausts memory. A round trip through an RDD drops the estimate.
    """
    spark = rows.sparkSession
    jvm_rdd = rows._jdf.rdd()
    # Use the JVM RDD to avoid pickling the rows.
    no_stats_df = DataFrame(
        spark._jsparkSession.createDataFrame(jvm_rdd, rows._jdf.schema()), spark
    )
    checkpointed_df, total = checkpoint_and_count(no_stats_df, weight)
    jvm_rdd.cleanShuffleDependencies(False)
    return checkpointed_df, total


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint to compressed Parquet, for wide rows that benefit from column pruning.

    The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "table")
    rows.write.parquet(path, compression="zstd")
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local, HDFS or object store path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename the ``source`` directory to ``target``, which must not exist."""
    (fs, src), (_, dst) = resolve_hadoop_path(spark, source), resolve_hadoop_path(
        spark, target
    )
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def _sibling_path(folder: JavaObject, place: str) -> str:
    return f"{folder.getParent().toString() or '.'}/{place}/{folder.getName()}"


def write_output(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: object
) -> None:
    """Write ``rows`` to ``path``, replacing any previous or partial output.

    The previous output stays in place until the new one is complete, and is then moved to
    ``SUPERSEDED``. Nothing is deleted, so an interruption cannot cause data loss.

    Raises:
        FileExistsError: ``path`` contains files not written by Spark. They are left untouched.
    """
    spark = rows.sparkSession
    fs, output_dir = resolve_hadoop_path(spark, path)
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    if not fs.exists(output_dir):
        writer.save(path, file_format, **options)
        return
    spark_files = fs.globStatus(output_dir.suffix(f"/{SPARK_OUTPUT_FILES}")) or ()
    if len(spark_files) != len(fs.listStatus(output_dir)):
        raise FileExistsError(f"{path} holds other files and will not be replaced")
    version = time.time_ns()
    staging_path = f"{_sibling_path(output_dir, PENDING)}/{version}"
    writer.save(staging_path, file_format, **options)
    move(spark, path, f"{_sibling_path(output_dir, SUPERSEDED)}/{version}")
    move(spark, staging_path, path)


def complete_output(spark: SparkSession, path: str) -> str:
    """Return ``path`` if ``write_output`` completed it, else its latest complete version.

    Raises:
        FileNotFoundError: No complete version exists.
    """
    fs, output_dir = resolve_hadoop_path(spark, path)
    if fs.exists(output_dir.suffix("/_SUCCESS")):
        return path
    _, marker_glob = resolve_hadoop_path(
        spark, f"{_sibling_path(output_dir, SUPERSEDED)}/*/_SUCCESS"
    )
    if not (markers := fs.globStatus(marker_glob)):
        raise FileNotFoundError(f"{path} is missing or was not written to its end")
    return max(marker.getPath().getParent().toString() for marker in markers)
