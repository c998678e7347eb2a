"""Test that models beat constant baselines on held-out data, avoid leakage and are deterministic."""

from datetime import date, timedelta

import numpy as np
import pytest

from eventkeep.models import anomalies, forecast, returns, segments
from eventkeep.operators.activity import compute_daily_totals
from eventkeep.queries import activity, audit
from eventkeep.queries.retention_sql import ACTIVE_USER_DAYS, RETURNING_USERS
from eventkeep.queries.workspace import read
from eventkeep.schemas import USER_EVENTS, USERS_AUDIT
from tests.support import at, collect_column, collect_rows, sql_rows

CASES = f"""
SELECT user_id, event_date, r.user_id IS NOT NULL AS returned
FROM ({ACTIVE_USER_DAYS}) LEFT JOIN ({RETURNING_USERS}) r USING (user_id, event_date)
"""
TOTALS_SCHEMA = "event_date date, event_type string, total_actions long"
PROFILE_SCHEMA = "user_id long, idle_days int, active_days long, total_spent long"


@pytest.fixture
def events(spark, sample_dir):
    return read(spark, sample_dir, USER_EVENTS)


def test_return_probabilities_beat_the_base_rate(spark, sample_dir):
    predictions = collect_rows(activity.return_7d_model(spark, sample_dir))
    holdout_sql = f"{CASES} WHERE event_date BETWEEN '2024-07-01' AND '2024-07-24'"
    assert [
        (user_id, day, label) for user_id, day, _, label in predictions
    ] == sql_rows(holdout_sql, sample_dir)

    training_rows = sql_rows(f"{CASES} WHERE event_date <= '2024-06-23'", sample_dir)
    base_rate = np.mean([label for _, _, label in training_rows])
    probabilities, labels = np.array([row[2:] for row in predictions], float).T
    assert np.all((probabilities >= 0) & (probabilities <= 1))
    assert np.mean((probabilities - labels) ** 2) <= 0.9 * np.mean(
        (base_rate - labels) ** 2
    )


def test_return_scores_are_independent_of_future_events_and_partitioning(events, table):
    def train_and_score(events_df, model_table):
        examples_df = returns.build_return_examples(events_df)
        returns.train_return_model(examples_df, date(2024, 6, 23), model_table)
        scored_df = returns.score_returns(
            examples_df.where("event_date = '2024-07-01'"), model_table
        )
        return collect_rows(scored_df, "user_id", "probability")

    history_df = events.where("event_time < '2024-07-02'").repartition(5)
    assert train_and_score(history_df, table("a")) == train_and_score(
        events, table("b")
    )


@pytest.mark.parametrize("active_days", [[], [1], [1, 2], [1, 2, 20]])
def test_return_model_handles_empty_or_small_training_sets(spark, table, active_days):
    times = [at(f"2024-01-{day:02}") for day in active_days] + [at("2024-03-01")]
    rows = [(1, "view", 0, time, time) for time in times]
    examples_df = returns.build_return_examples(
        spark.createDataFrame(rows, USER_EVENTS.schema)
    )
    returns.train_return_model(examples_df, date(2024, 1, 31), table("model"))
    probabilities = collect_column(
        returns.score_returns(examples_df, table("model")), "probability"
    )
    assert len(probabilities) == len(times) and all(0 <= p <= 1 for p in probabilities)


def test_segments_explain_most_variance_regardless_of_partitioning(
    spark, sample_dir, events
):
    rows = collect_rows(activity.user_segments(spark, sample_dir))
    assert [row[:4] for row in rows] == sql_rows(
        """SELECT user_id, DATE '2024-08-01' - max(event_time::DATE),
                  count(DISTINCT event_time::DATE), sum(points_spent)
           FROM user_events WHERE event_time < '2024-08-01' GROUP BY user_id""",
        sample_dir,
    )
    features = np.log1p(np.array([row[1:4] for row in rows], float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] for row in rows])
    assert set(labels) == set(range(5))
    within_cluster_sse = sum(
        features[labels == s].var(axis=0).sum() * np.sum(labels == s) for s in range(5)
    )
    assert within_cluster_sse <= 0.35 * np.sum(features**2)

    profiles_df = segments.build_user_profiles(events, date(2024, 8, 1)).repartition(3)
    assert collect_rows(segments.segment_users(profiles_df)) == rows


@pytest.mark.parametrize("users", [0, 1, 20])
def test_users_with_identical_feature_vectors_share_a_segment(spark, users):
    profiles_df = spark.createDataFrame(
        [(n, 3, 2, -n) for n in range(users)], PROFILE_SCHEMA
    )
    assert collect_column(segments.segment_users(profiles_df), "segment") == [0] * users


def test_forecast_beats_mean_baseline_without_data_leakage(spark, sample_dir, events):
    result = collect_rows(activity.daily_actions_forecast(spark, sample_dir))
    means = dict(
        sql_rows(
            """SELECT event_type, count(*) / 180 FROM user_events
               WHERE DATE '2024-07-17' - event_time::DATE BETWEEN 0 AND 179 GROUP BY ALL""",
            sample_dir,
        )
    )
    counts_sql = (
        "SELECT event_type, event_time::DATE, count(*) FROM user_events GROUP BY ALL"
    )
    counts = {
        (event_type, day): count
        for event_type, day, count in sql_rows(counts_sql, sample_dir)
    }
    keys = [
        (event_type, date(2024, 7, day))
        for event_type in sorted(means)
        for day in range(18, 32)
    ]
    assert [(event_type, day, actual) for event_type, day, _, actual in result] == [
        (*k, counts.get(k, 0)) for k in keys
    ]

    total_abs_error = sum(abs(predicted - actual) for _, _, predicted, actual in result)
    assert total_abs_error <= 0.8 * sum(
        abs(means[event_type] - actual) for event_type, _, _, actual in result
    )

    history_df = compute_daily_totals(events.where("event_time < '2024-07-18'"))
    history_only_forecast = collect_rows(
        forecast.forecast_actions(history_df, date(2024, 7, 17))
    )
    assert [row[:3] for row in history_only_forecast] == [row[:3] for row in result]


def test_forecast_is_robust_to_single_outlier(spark):
    last_day = date(2024, 7, 17)
    rows = [
        (last_day - timedelta(days=n), "view", 10**6 if n == 2 else 100)
        for n in range(180)
    ]
    result = forecast.forecast_actions(
        spark.createDataFrame(rows, TOTALS_SCHEMA), last_day
    )
    assert collect_column(result, "forecast_actions") == pytest.approx([100] * 14)


def test_forecast_is_zero_for_inactive_types_and_omits_types_first_seen_after_cutoff(
    spark,
):
    rows = [(date(2024, 1, day), "old", 900) for day in range(20, 30)]
    totals_df = spark.createDataFrame(
        [*rows, (date(2024, 7, 18), "new", 5)], TOTALS_SCHEMA
    )
    result = forecast.forecast_actions(totals_df, date(2024, 7, 17))
    assert collect_rows(result, "event_type", "forecast_actions") == [("old", 0.0)] * 14


def test_anomaly_scores_use_per_account_baseline(spark):
    noon = at("2024-01-01 12:00")
    changes = [
        (account, noon + timedelta(days=day, seconds=second), "name")
        for day in range(30)
        for account, daily_count in (("busy", 200 + day % 7), ("quiet", 2))
        for second in range(daily_count)
    ]
    changes += [
        ("quiet", at("2024-01-10 14:00") + timedelta(seconds=s), "role")
        for s in range(40)
    ]
    changes += [(None, noon, None), ("quiet", None, "role")]
    rows = [
        (n, n, time, account, field, None, None)
        for n, (account, time, field) in enumerate(changes)
    ]
    signals_df = anomalies.compute_daily_account_signals(
        spark.createDataFrame(rows, USERS_AUDIT.schema)
    )
    scored_df = anomalies.score_account_days(signals_df)
    ranked_rows = collect_rows(
        scored_df, "rank", "changed_by", "change_date", "main_signal", "score"
    )
    assert len(ranked_rows) == 61
    assert ranked_rows[0][:4] == (1, "quiet", date(2024, 1, 10), "role_changes")
    assert (
        max(score for _, account, _, _, score in ranked_rows if account == "busy") < 1
    )


def test_every_account_day_is_ranked_by_its_score(spark, awkward_dir):
    ranked_df = audit.audit_anomaly_scores(spark, awkward_dir)
    assert collect_rows(ranked_df, "changed_by", "change_date", "changes") == sql_rows(
        """SELECT changed_by, changed_at::DATE, count(*) FROM users_audit
           WHERE changed_at IS NOT NULL GROUP BY ALL""",
        awkward_dir,
    )
    ranks, scores = zip(*collect_rows(ranked_df, "rank", "score"))
    assert ranks == tuple(range(1, len(ranks) + 1)) and list(scores) == sorted(
        scores, reverse=True
    )
