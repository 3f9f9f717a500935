"""Anomaly scores for ledger rows, based on amount and hour of day."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerlens.config import RiskSettings
from ledgerlens.functions.forest import HOURS, Forest, fit_forest
from ledgerlens.functions.money import sum_absolute_amounts, sum_amounts
from ledgerlens.functions.times import truncate_to_month
from ledgerlens.operators.findings import HIGH_RISK, to_findings
from ledgerlens.operators.groups import Groups
from ledgerlens.operators.ordered import percentiles, rank_distinct_values
from ledgerlens.operators.skew import (
    group_for_python_udf,
    lookup,
    get_max_rows_in_memory,
)
from ledgerlens.storage import checkpoint, write_output

MODEL_SCHEMA = (
    "amount_splits array<double>, scores array<double>, training_rows long, cut double"
)


def extract_risk_features(ledger: DataFrame) -> DataFrame:
    """Keep rows with a non-null amount and timestamp, and add ``hour_of_day``."""
    is_scorable = F.col("amount").isNotNull() & F.col("txn_ts").isNotNull()
    return ledger.where(is_scorable).withColumn("hour_of_day", F.hour("txn_ts"))


def _is_training_sample(row_count: Column, settings: RiskSettings) -> Column:
    """Return a predicate that samples about ``trees * sample_size`` of ``row_count`` rows.

    Sampling uses a hash of ``row_id``, so it is independent of partitioning and row order.
    """
    fraction = settings.trees * settings.sample_size / F.greatest(row_count, F.lit(1))
    return F.xxhash64("row_id", F.lit(settings.seed)) / 2.0**64 + 0.5 <= fraction


def _compute_score_thresholds(
    scored: DataFrame, contamination: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's ``cut``: the exact, interpolated ``1 - contamination`` score quantile.

    A forest has a fixed number of cells, which bounds the distinct scores for any group size.
    """
    threshold = F.percentile("score", 1 - contamination, F.col("count")).alias("cut")
    return scored.groupBy(*by, "score").count().groupBy(*by).agg(threshold)


@dataclass(frozen=True)
class RiskModel:
    """A fitted isolation forest. Its size, a few megabytes at most, is set by ``RiskSettings``.

    ``cut`` is the high-risk score threshold; it is None until ``with_cut`` is called.
    """

    forest: Forest
    training_rows: int
    cut: float | None = None

    @classmethod
    def fit(
        cls, features: DataFrame, settings: RiskSettings = RiskSettings()
    ) -> "RiskModel":
        """Fit the forest on a random sample of the output of ``extract_risk_features``.

        Only about ``trees * sample_size`` rows are collected, regardless of ledger size.
        """
        row_count = features.count()
        sample = (
            features.where(_is_training_sample(F.lit(row_count), settings))
            .select("row_id", F.col("amount").cast("double"), "hour_of_day")
            .toArrow()
            .sort_by("row_id")
        )
        forest = fit_forest(
            sample["amount"].to_numpy(),
            sample["hour_of_day"].to_numpy(),
            settings.trees,
            settings.sample_size,
            settings.seed,
        )
        return cls(forest, row_count)

    def with_cut(self, features: DataFrame, contamination: float) -> "RiskModel":
        """Return a copy whose threshold flags the top ``contamination`` share of ``features``."""
        scored = features.select(self.score().alias("score"))
        (threshold,) = _compute_score_thresholds(scored, contamination).first()
        return RiskModel(
            self.forest, self.training_rows, 1.0 if threshold is None else threshold
        )

    def score(
        self, amount: Column | str = "amount", hour: Column | str = "hour_of_day"
    ) -> Column:
        """Return the score in (0, 1] for a non-null amount and hour; higher is more anomalous."""
        forest = self.forest

        def score_batch(amounts: pa.Array, hours: pa.Array) -> pa.Array:
            return pa.array(forest.score(amounts.to_numpy(), hours.to_numpy()))

        # Mark as nondeterministic so Spark does not inline the UDF into a filter and run it twice.
        score_udf = F.arrow_udf(score_batch, DoubleType()).asNondeterministic()
        return score_udf(
            (F.col(amount) if isinstance(amount, str) else amount).cast("double"), hour
        )

    def flag(self, features: DataFrame) -> DataFrame:
        """Add ``score`` and keep rows strictly above the threshold. Supports streaming input."""
        if self.cut is None:
            raise ValueError("the model has no cut yet; call with_cut first")
        return features.withColumn("score", self.score()).where(
            F.col("score") > self.cut
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to ``<folder>/risk_model``, overwriting any existing model."""
        model_table = pa.table(
            {
                "amount_splits": [self.forest.amount_splits],
                "scores": [self.forest.scores.ravel()],
                "training_rows": [self.training_rows],
                "cut": pa.array([self.cut], pa.float64()),
            }
        )
        write_output(spark.createDataFrame(model_table), f"{folder}/risk_model")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RiskModel":
        model_df = spark.read.schema(MODEL_SCHEMA).parquet(f"{folder}/risk_model")
        (row,) = model_df.toArrow().to_pylist()
        forest = Forest(
            np.array(row["amount_splits"]), np.reshape(row["scores"], (-1, HOURS))
        )
        return cls(forest, row["training_rows"], row["cut"])


def fit_risk_model(
    features: DataFrame, settings: RiskSettings = RiskSettings()
) -> RiskModel:
    """Fit an isolation forest and calibrate its threshold on the same ``features``."""
    return RiskModel.fit(features, settings).with_cut(features, settings.contamination)


def compute_isolation_scores(
    ledger: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Extract risk features and add the ``score`` from a forest fitted on the same rows."""
    features = extract_risk_features(ledger)
    return features.withColumn("score", RiskModel.fit(features, settings).score())


def _score_each_group(
    features: DataFrame, by: Sequence[str], settings: RiskSettings
) -> DataFrame:
    """Fit and apply one forest per group on the executors.

    Groups too large for one task are sharded. The group's training sample is replicated to every
    shard and each fits an identical forest, which is cheaper than distributing models.
    """
    columns = features.columns
    trees = settings.trees
    sample_size = settings.sample_size
    seed = settings.seed

    def fit_and_score(shard: pa.Table) -> pa.Table:
        sample = shard.select(["row_id", "_value", "hour_of_day"]).filter(
            shard["_drawn"]
        )
        _, amounts, hours = (
            column.to_numpy() for column in sample.sort_by("row_id").columns
        )
        forest = fit_forest(amounts, hours, trees, sample_size, seed)
        assigned = shard.filter(shard["_own"])
        scores = forest.score(
            assigned["_value"].to_numpy(), assigned["hour_of_day"].to_numpy()
        )
        return assigned.select(columns).append_column("score", pa.array(scores))

    num_shards = F.ceil(F.col("_rows") / get_max_rows_in_memory(features.sparkSession))
    shard_id = F.pmod(F.hash("row_id"), num_shards)
    is_sampled = _is_training_sample(F.col("_rows"), settings)
    target_shards = F.when(is_sampled, F.sequence(F.lit(0), num_shards - 1)).otherwise(
        F.array(shard_id)
    )
    output_schema = features.withColumn(
        "score", F.lit(None).cast("double")
    ).schema.toNullable()
    sharded = (
        Groups.of(features, by)
        .with_totals(_rows=F.count("*"))
        .rows()
        .withColumn("_shard", F.explode(target_shards))
        .withColumns(
            {
                "_drawn": is_sampled,
                "_own": F.col("_shard") == shard_id,
                "_value": F.col("amount").cast("double"),
            }
        )
    )
    return group_for_python_udf(sharded, [*by, "_shard"]).applyInArrow(
        fit_and_score, output_schema
    )


def compute_isolation_scores_by_group(
    ledger: DataFrame, by: Sequence[str], settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Return risk features with ``score`` and ``high_risk``, using a separate model per group."""
    scored = checkpoint(_score_each_group(extract_risk_features(ledger), by, settings))
    with_thresholds = lookup(
        scored, _compute_score_thresholds(scored, settings.contamination, by), by
    )
    return with_thresholds.select(*scored.columns, F.expr("score > cut AS high_risk"))


def high_risk_transactions(
    ledger: DataFrame, settings: RiskSettings = RiskSettings(), by: Sequence[str] = ()
) -> DataFrame:
    """Return findings for the most anomalous ledger rows, overall or per group.

    A fixed fraction is flagged, so even a clean ledger has findings unless its top scores tie.
    """
    if by:
        flagged = compute_isolation_scores_by_group(ledger, by, settings).where(
            "high_risk"
        )
    else:
        features = extract_risk_features(ledger)
        flagged = fit_risk_model(features, settings).flag(features)
    return to_findings(flagged, HIGH_RISK, [*by, "row_id"])


def risk_flag_reasons(
    ledger: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Attribute each high-risk flag to the row's ``amount`` or ``hour``.

    The row is rescored with one feature at a time set to the ledger's lower median. The feature
    whose replacement lowers the score more is reported as the reason.
    """
    features = extract_risk_features(ledger).select("row_id", "amount", "hour_of_day")
    model = fit_risk_model(features, settings)
    values = features.unpivot([], ["amount", "hour_of_day"], "feature", "value")
    ranked = rank_distinct_values(values, "value", ["feature"])
    medians = dict(
        ranked.groupBy("feature").agg(*percentiles("value", {"median": 50})).collect()
    )
    median_amount, median_hour = (
        F.lit(medians.get(name)).cast(features.schema[name].dataType)
        for name in ("amount", "hour_of_day")
    )
    is_amount_driven = F.col("score_at_typical_amount") <= F.col(
        "score_at_typical_hour"
    )
    return (
        model.flag(features)
        .select(
            *features.columns,
            median_amount.alias("typical_amount"),
            median_hour.alias("typical_hour"),
            "score",
            model.score(amount=median_amount).alias("score_at_typical_amount"),
            model.score(hour=median_hour).alias("score_at_typical_hour"),
        )
        .withColumn("reason", F.when(is_amount_driven, "amount").otherwise("hour"))
    )


def evaluate_review_quotas(
    ledger: DataFrame,
    quota_percents: Sequence[int] = (1, 2, 5, 10),
    settings: RiskSettings = RiskSettings(),
) -> DataFrame:
    """Return each quota's score threshold (``cut``) and the row count and amount above it.

    The ledger is scored once and aggregated into a histogram whose size is bounded by the forest.
    """
    histogram = (
        compute_isolation_scores(ledger, settings)
        .groupBy("score")
        .agg(F.count("*").alias("rows"), sum_absolute_amounts().alias("money"))
        .withColumn("quota_percent", F.explode(F.lit(list(quota_percents))))
    )
    quota_window = Window.partitionBy("quota_percent")
    cumulative_rows = F.sum("rows").over(quota_window.orderBy(F.desc("score")))
    is_flagged = F.col("flagged")
    return (
        histogram.withColumn(
            "flagged",
            cumulative_rows * 100
            <= F.sum("rows").over(quota_window) * F.col("quota_percent"),
        )
        .groupBy("quota_percent")
        .agg(
            F.sum("rows").alias("scored_rows"),
            F.max(F.when(~is_flagged, F.col("score")).otherwise(0.0)).alias("cut"),
            F.sum(F.when(is_flagged, F.col("rows")).otherwise(0)).alias("flagged_rows"),
            sum_amounts(F.when(is_flagged, F.col("money"))).alias("flagged_amount"),
        )
    )


def risk_drift_by_month(ledger: DataFrame, model: RiskModel) -> DataFrame:
    """Compute the monthly mean score and flagged row count using an earlier period's model.

    A model trained on fewer than two rows is uninformative and yields an empty result.
    """
    return (
        extract_risk_features(ledger)
        .where(F.lit(model.training_rows >= 2))
        .select(
            truncate_to_month("txn_ts").alias("txn_month"), model.score().alias("score")
        )
        .groupBy("txn_month")
        .agg(
            F.count("*").alias("scored_rows"),
            # Average as decimals so the result does not depend on partitioning.
            F.avg(F.col("score").cast("decimal(12,9)"))
            .cast("double")
            .alias("mean_score"),
            F.count_if(F.col("score") > model.cut).alias("flagged_rows"),
        )
    )
