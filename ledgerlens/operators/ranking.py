"""A ranking model that is trained on ID-matched pairs and then matches rows without using IDs.

A candidate's features are its time lag and whether its amount and label equal the ledger row's.
The weights are constrained to reward agreement and penalize time distance, so the best candidate
is always the nearest earlier or later row for some agreement pattern. Scoring eight neighbours per
row is therefore equivalent to scoring a whole window, which may contain millions of rows.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import product, starmap
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import normalize_text
from ledgerlens.functions.times import HOUR, TimeWindow, floor_div, to_epoch_micros
from ledgerlens.operators.id_matching import get_unique_id_pairs
from ledgerlens.operators.lanes import find_adjacent_matches
from ledgerlens.storage import checkpoint

# Each feature is signed so that a higher value never lowers the match probability.
FEATURES = {
    "same_amount": "same_amount",
    "same_label": "same_label",
    "cleared_after_booking": "lag_hours >= 0",
    "days_late": "-greatest(lag_hours, 0) / 24",
    "days_early": "least(lag_hours, 0) / 24",
}

# Synthetic training examples that act as a prior. They also allow the model to be fitted on
# books that have no known pairs.
PRIOR_EXAMPLES = """
    VALUES (true, true, 0, 1), (true, false, 0, 1), (false, false, 0, 0), (false, false, 24, 0)
    AS prior(same_amount, same_label, lag_hours, is_partner)"""

REGULARISATION = 1e-4

# Candidates below this probability are dropped. For rows left without a proposal as a result, a
# calibrated model would have been correct less than this fraction of the time.
MIN_PROBABILITY = 0.005


def _feature(name: str) -> Column:
    return F.expr(FEATURES[name]).cast("double")


def _description_key() -> Column:
    """Key a description by its numbers, which survive rewording, or else by its normalized text."""
    numbers = F.array_join(
        F.sort_array(F.regexp_extract_all("description", F.lit(r"\d+"), 0)), " "
    )
    return F.coalesce(
        F.nullif(numbers, F.lit("")), F.nullif(normalize_text(), F.lit(""))
    )


def find_match_candidates(books: DataFrame, window: TimeWindow) -> DataFrame:
    """For each ledger row, find the bank rows in the same account that could be its best match.

    ``txn_id`` is not used.
    """
    labelled = books.select(
        "*", to_epoch_micros("txn_ts").alias("at"), _description_key().alias("label")
    )
    base_cols = ["side", "row_id", "account_id", "at"]
    transactions = checkpoint(labelled.select(*base_cols, "amount", "label"))

    def build_blocking_key(same_amount: bool, same_label: bool) -> Column:
        """Return the key for an agreement pattern, or null (later dropped) if a key column is null."""
        match_cols = ["account_id", *["amount"] * same_amount, *["label"] * same_label]
        all_non_null = " AND ".join(f"{column} IS NOT NULL" for column in match_cols)
        digest = f"xxhash64({', '.join(match_cols)})"
        return F.expr(
            f"if({all_non_null}, ({digest}, {same_amount}, {same_label}), NULL)"
        )

    key_cols = ["digest", "same_amount", "same_label"]
    blocking_keys = F.array(
        *starmap(build_blocking_key, product([True, False], repeat=2))
    )
    keyed_rows = transactions.select(
        *base_cols, F.inline(blocking_keys).alias(*key_cols)
    )
    return (
        find_adjacent_matches(keyed_rows, window, [*key_cols, "account_id"])
        .groupBy("ledger_row_id", "bank_row_id", "lag")
        .agg(
            F.max("same_amount").alias("same_amount"),
            F.max("same_label").alias("same_label"),
        )
        .withColumn("lag_hours", floor_div("lag", HOUR))
    )


def get_known_pairs(books: DataFrame) -> DataFrame:
    """Return both row IDs and ``ledger_txn_ts`` for IDs that occur exactly once in each book."""
    pairs = get_unique_id_pairs(books, "row_id", "txn_ts")
    return pairs.select("ledger_row_id", "bank_row_id", "ledger_txn_ts")


@dataclass(frozen=True)
class MatchModel:
    """A logistic regression model that predicts whether a candidate is the true match.

    Candidates below ``min_probability`` are not proposed.
    """

    intercept: float
    weights: dict[str, float]
    min_probability: float = MIN_PROBABILITY

    @classmethod
    def fit(cls, candidates: DataFrame, known_pairs: DataFrame) -> "MatchModel":
        """Train on the ``find_match_candidates`` output for the ledger rows in ``known_pairs``."""
        ground_truth = known_pairs.selectExpr(
            "ledger_row_id", "bank_row_id AS partner_id"
        )
        examples = candidates.join(ground_truth, "ledger_row_id").selectExpr(
            "same_amount",
            "same_label",
            "lag_hours",
            "int(bank_row_id = partner_id) AS is_partner",
        )
        # Aggregating leaves at most eight rows per hour of the window. Sorting them in a single
        # partition makes the fitted weights deterministic.
        weighted_examples = checkpoint(
            examples.union(candidates.sparkSession.sql(PRIOR_EXAMPLES))
            .groupBy(*examples.columns)
            .count()
            .repartition(1)
            .sortWithinPartitions(*examples.columns)
        )
        model = LogisticRegression(
            labelCol="is_partner",
            weightCol="count",
            regParam=REGULARISATION,
            lowerBoundsOnCoefficients=Matrices.dense(
                1, len(FEATURES), [0.0] * len(FEATURES)
            ),
        ).fit(
            weighted_examples.withColumn(
                "features", array_to_vector(F.array(*map(_feature, FEATURES)))
            )
        )
        return cls(model.intercept, dict(zip(FEATURES, map(float, model.coefficients))))

    def probability(self) -> Column:
        terms = (_feature(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + F.exp(-reduce(add, terms, self.intercept)))

    def propose(self, candidates: DataFrame) -> DataFrame:
        """Return each ledger row's most probable candidate, if it reaches ``min_probability``.

        Ties are broken by equal amount, then smallest absolute lag, then lowest ``row_id``.
        """
        sort_key = F.expr("(-probability, NOT same_amount, abs(lag), bank_row_id)")
        return (
            candidates.withColumn("probability", self.probability())
            .where(F.col("probability") >= self.min_probability)
            .groupBy("ledger_row_id")
            .agg(
                F.min_by("bank_row_id", sort_key).alias("bank_row_id"),
                F.max("probability").alias("probability"),
            )
        )
