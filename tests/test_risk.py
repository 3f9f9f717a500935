"""Tests for isolation forest risk scoring, using an independent recursive forest as reference."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from ledgerlens.config import RiskSettings
from ledgerlens.functions.forest import expected_path_length, fit_forest
from ledgerlens.operators import risk
from ledgerlens.operators.skew import get_max_rows_in_memory
from ledgerlens.queries import CATALOG
from ledgerlens.sources.tables import read_ledger
from tests.brute_force import compute_forest_scores
from tests.rows import (
    timestamp_at,
    entry,
    frame,
    read_stored_rows,
    values,
    write_tables,
)


def read_scorable_rows(data_dir: str) -> list[dict]:
    rows = read_stored_rows(data_dir, "ledger_entries")
    scorable_rows = (
        row for row in rows if row["amount"] is not None and row["txn_ts"] is not None
    )
    return sorted(scorable_rows, key=lambda row: row["row_id"])


def to_feature_matrix(rows: list[dict]) -> np.ndarray:
    return np.array([(float(row["amount"]), row["txn_ts"].hour) for row in rows])


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def scores(spark, data_dir) -> np.ndarray:
    scored_rows = values(CATALOG["risk_scores"](spark, data_dir), "row_id", "score")
    assert [row_id for row_id, _ in scored_rows] == [
        row["row_id"] for row in read_scorable_rows(data_dir)
    ]
    return np.array([score for _, score in scored_rows])


def test_path_lengths_match_hand_computed_values():
    amounts = np.array([100.0, 200.0, 300.0, 300.0])
    hours = np.zeros(4, dtype=int)
    scores = fit_forest(amounts, hours, trees=4000, sample_size=256, seed=1).score(
        amounts, hours
    )
    path_lengths = -np.log2(scores) * expected_path_length(np.array(4))
    assert path_lengths == pytest.approx([1.5, 2.0, 2.5, 2.5], abs=0.03)


def test_scores_agree_with_reference_forest(data_dir, scores):
    features = to_feature_matrix(read_scorable_rows(data_dir))
    reference_scores = compute_forest_scores(features, features)
    assert 0 < scores.min() and scores.max() <= 1
    assert np.abs(scores - reference_scores).mean() <= 0.03
    assert pd.Series(scores).rank().corr(pd.Series(reference_scores).rank()) >= 0.85


def test_scores_do_not_depend_on_partitioning(spark, small_dir):
    ledger_df = read_ledger(spark, small_dir)
    subsample_settings = RiskSettings(trees=10, sample_size=32)
    original_scores, repartitioned_scores = (
        values(risk.compute_isolation_scores(df, subsample_settings), "row_id", "score")
        for df in (ledger_df, ledger_df.repartition(5, "amount"))
    )
    assert original_scores == repartitioned_scores


def test_flags_rows_above_95th_percentile(spark, data_dir, scores):
    threshold = np.percentile(scores, 95)
    expected = [
        (row["row_id"],)
        for row, score in zip(read_scorable_rows(data_dir), scores)
        if score > threshold
    ]
    assert (
        values(CATALOG["high_risk_transactions"](spark, data_dir), "row_id") == expected
    )


def test_large_payment_at_night_scores_highest(spark):
    typical_rows = [
        entry(n, amount=90 + n % 23, txn_ts=timestamp_at(9 + n % 8))
        for n in range(1000)
    ]
    scored_df = risk.compute_isolation_scores(
        frame(
            spark, [*typical_rows, entry(-1, None, 1_000_000, txn_ts=timestamp_at(3))]
        )
    )
    assert values(scored_df, "score", "row_id")[-1][1] == -1


@pytest.mark.parametrize("size", [0, 1, 50])
def test_rows_with_identical_features_are_not_flagged(spark, size):
    ledger_df = frame(spark, [entry(row_id) for row_id in range(size)])
    assert values(risk.compute_isolation_scores(ledger_df), "score") == [(0.5,)] * size
    assert risk.high_risk_transactions(ledger_df).isEmpty()


def test_each_account_has_its_own_forest_and_threshold(spark, small_dir):
    rows_by_account = defaultdict(list)
    for row in CATALOG["risk_scores_by_account"](spark, small_dir).collect():
        rows_by_account[row.account_id].append(row)
    assert sum(map(len, rows_by_account.values())) == len(read_scorable_rows(small_dir))
    for rows in rows_by_account.values():
        scores = np.array([row.score for row in rows])
        assert [row.high_risk for row in rows] == list(
            scores > np.percentile(scores, 95)
        )
        if len(rows) >= 30:
            features = np.array([(float(row.amount), row.hour_of_day) for row in rows])
            assert (
                np.abs(scores - compute_forest_scores(features, features)).mean()
                <= 0.04
            )


def test_sharded_group_scores_match_single_account_scores(
    spark, awkward_dir, tiny_pieces
):
    ledger_df = read_ledger(spark, awkward_dir)
    settings = RiskSettings(trees=8, sample_size=16)
    all_accounts_df = risk.compute_isolation_scores_by_group(
        ledger_df, ["account_id"], settings
    )
    single_account_df = risk.compute_isolation_scores(
        ledger_df.where("account_id = 1"), settings
    )
    assert single_account_df.count() > get_max_rows_in_memory(spark)
    assert values(all_accounts_df.where("account_id = 1"), "row_id", "score") == values(
        single_account_df, "row_id", "score"
    )


def test_thresholds_respect_quotas_and_report_exact_totals(spark, data_dir, scores):
    rows = read_scorable_rows(data_dir)
    quotas = values(CATALOG["approx_high_risk_cut"](spark, data_dir))
    assert [quota[:2] for quota in quotas] == [
        (percent, len(rows)) for percent in (1, 2, 5, 10)
    ]
    for percent, _, threshold, flagged_rows, flagged_amount in quotas:
        assert (scores > threshold).sum() == flagged_rows <= len(rows) * percent / 100
        assert (scores >= threshold).sum() >= len(rows) * percent / 100
        assert flagged_amount == sum(
            abs(r["amount"]) for r, s in zip(rows, scores) if s > threshold
        )


def test_flag_reasons_rescore_at_median_amount_and_hour(spark, data_dir, scores):
    rows = read_scorable_rows(data_dir)
    median_index = (len(rows) - 1) // 2
    median_amount = sorted(row["amount"] for row in rows)[median_index]
    median_hour = sorted(row["txn_ts"].hour for row in rows)[median_index]
    forest = risk.RiskModel.fit(
        risk.extract_risk_features(read_ledger(spark, data_dir))
    ).forest
    reasons = CATALOG["risk_flag_reasons"](spark, data_dir).collect()
    assert len(reasons) == (scores > np.percentile(scores, 95)).sum()
    for row in reasons:
        assert (row.typical_amount, row.typical_hour) == (median_amount, median_hour)
        assert row.score_at_typical_amount == forest.score(
            float(median_amount), row.hour_of_day
        )
        assert row.score_at_typical_hour == forest.score(float(row.amount), median_hour)
        is_amount_driven = row.score_at_typical_amount <= row.score_at_typical_hour
        assert row.reason == ("amount" if is_amount_driven else "hour")


def test_model_save_load_round_trip(spark, awkward_dir, tmp_path):
    model = risk.fit_risk_model(
        risk.extract_risk_features(read_ledger(spark, awkward_dir))
    )
    model.save(spark, str(tmp_path))
    loaded = risk.RiskModel.load(spark, str(tmp_path))
    assert (loaded.cut, loaded.training_rows) == (model.cut, model.training_rows)
    assert all(map(np.array_equal, loaded.forest, model.forest))


def test_drift_agrees_with_reference_forest_trained_on_first_year(spark, medium_dir):
    rows = read_scorable_rows(medium_dir)
    months = np.array([row["txn_ts"].date().replace(day=1) for row in rows])
    in_baseline = np.array([month.year == 2023 for month in months])
    reference_scores = compute_forest_scores(
        to_feature_matrix(rows)[in_baseline], to_feature_matrix(rows)
    )
    flagged = reference_scores > np.percentile(reference_scores[in_baseline], 95)
    drift = values(CATALOG["risk_drift_by_month"](spark, medium_dir))
    assert {month: count for month, count, *_ in drift} == Counter(months)
    for month, count, mean_score, flagged_rows in drift:
        if count >= 500:
            assert mean_score == pytest.approx(
                reference_scores[months == month].mean(), abs=0.03
            )
            assert flagged_rows / count == pytest.approx(
                flagged[months == month].mean(), abs=0.03
            )


def test_streaming_alerts_match_batch_scoring_with_same_model(spark, medium_dir):
    features_df = risk.extract_risk_features(read_ledger(spark, medium_dir))
    model = risk.fit_risk_model(features_df.where("year(received_ts) < 2024"))
    expected = values(
        model.flag(features_df.where("year(received_ts) >= 2024")), "row_id", "score"
    )
    alerts_df = CATALOG["stream_risk_alerts"](spark, medium_dir)
    assert expected
    assert values(alerts_df, "row_id", "score", "cut") == [
        (*alert, model.cut) for alert in expected
    ]


def test_single_training_row_produces_no_drift_or_alerts(spark, tmp_path):
    training_ts = datetime(2023, 5, 1)
    ledger = [
        entry(0, txn_ts=training_ts, received_ts=training_ts),
        entry(1),
        entry(2, amount=9999),
    ]
    data_dir = write_tables(tmp_path, ledger_entries=ledger)
    assert CATALOG["risk_drift_by_month"](spark, data_dir).isEmpty()
    assert CATALOG["stream_risk_alerts"](spark, data_dir).isEmpty()
