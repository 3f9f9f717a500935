"""Sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% evaluation holdout. Null IDs are always held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % FOLDS == 0, F.lit(True))


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for at most ``max_examples`` IDs that are not held out.

    If more IDs qualify, those with the lowest hashes are selected. The limit allows the labels to
    be broadcast, which avoids shuffling the corpus. Labels other than 0 and 1, including null, are
    ignored, as are IDs with conflicting labels.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & ~is_held_out())
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels.drop("highest")), "doc_id"
    )
