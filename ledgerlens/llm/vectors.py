"""Input validation and top-k ranking shared by the two vector search implementations."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.arrays import positions_in_runs, run_lengths


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all of its components are non-null and finite."""
    # NaN sorts above infinity, so one comparison excludes both.
    return F.forall(
        vector, lambda x: F.abs(x.cast("double")) < float("inf")
    ).eqNullSafe(True)


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one finite ``embedding`` per non-null ``vec_id``, keeping the lowest for duplicates."""
    return (
        df.where(F.col("vec_id").isNotNull() & is_finite("embedding"))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def top_k_per_group(
    groups: np.ndarray, items: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` scores in rank order; ties go to the lower item."""
    order = np.lexsort([items, -scores, groups])
    return order[positions_in_runs(run_lengths(groups[order])) < k]


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query. Spark applies the limit per task before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)
