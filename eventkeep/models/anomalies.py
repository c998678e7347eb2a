"""Detect anomalies in the daily activity of accounts that make audited changes.

Each account-day is described by a few count signals. An account's baseline is the median and median
absolute deviation (MAD) of each signal, both of which are robust to outliers. A day is scored by
how far its signals exceed the baseline.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventkeep.functions.numbers import sum_if
from eventkeep.functions.times import truncate_to_day
from eventkeep.operators.audit import AUDITED_FIELDS
from eventkeep.operators.ordering import number_rows

SIGNALS = ("changes", "largest_burst", "role_changes", "email_changes", "night_changes")

_NIGHT_END_HOUR = 6
# Scale factor from MAD to standard deviation for a normal distribution.
_MAD_TO_STDDEV = 1.4826
# The square root of a Poisson update count has a standard deviation of about 0.5, and one
# update can log a row for every audited field.
_NOISE_STDDEV = 0.5 * math.sqrt(len(AUDITED_FIELDS))
# Accounts with fewer active days have too little history and are scored against a zero baseline.
_MIN_BASELINE_DAYS = 5


def compute_daily_account_signals(audit_log: DataFrame) -> DataFrame:
    """Aggregate signals per acting account for each day on which it made a change."""
    counts_by_timestamp = (
        audit_log.where(F.isnotnull("changed_at"))
        .groupBy("changed_by", "changed_at")
        .agg(
            F.count("*").alias("changes"),
            F.count_if(F.col("field_changed") == "role").alias("role_changes"),
            F.count_if(F.col("field_changed") == "email").alias("email_changes"),
        )
    )
    return counts_by_timestamp.groupBy(
        "changed_by", truncate_to_day("changed_at").alias("change_date")
    ).agg(
        F.sum("changes").alias("changes"),
        F.max("changes").alias("largest_burst"),
        F.sum("role_changes").alias("role_changes"),
        F.sum("email_changes").alias("email_changes"),
        sum_if(F.hour("changed_at") < _NIGHT_END_HOUR, "changes").alias(
            "night_changes"
        ),
    )


def score_account_days(daily_signals: DataFrame) -> DataFrame:
    """Add an anomaly ``score``, its ``main_signal`` and a ``rank`` by descending score.

    The score is the L2 norm of the signals' positive robust z-scores. If no signal exceeds its
    baseline, the score is 0 and ``main_signal`` is null.
    """
    # An account has at most one row per calendar day.
    by_account = Window.partitionBy("changed_by")
    has_baseline = F.count("*").over(by_account) >= _MIN_BASELINE_DAYS
    baselines = {
        f"usual_{signal}": F.when(
            has_baseline, F.median(signal).over(by_account)
        ).otherwise(0.0)
        for signal in SIGNALS
    }

    def clipped_z_score(signal: str) -> Column:
        residual = F.sqrt(signal) - F.sqrt(f"usual_{signal}")
        robust_stddev = F.median(F.abs(residual)).over(by_account) * _MAD_TO_STDDEV
        stddev = F.greatest(F.when(has_baseline, robust_stddev), F.lit(_NOISE_STDDEV))
        return F.greatest(residual, F.lit(0.0)) / stddev

    z_scores = {signal: F.col(f"excess_{signal}") for signal in SIGNALS}
    score = F.sqrt(sum(value * value for value in z_scores.values()))
    top_signal = F.greatest(
        *(
            F.struct(z_scores[name].alias("excess"), F.lit(name).alias("signal"))
            for name in SIGNALS
        )
    )
    scored = (
        daily_signals.withColumns(baselines)
        .withColumns(
            {f"excess_{signal}": clipped_z_score(signal) for signal in SIGNALS}
        )
        .select(
            *daily_signals.columns,
            "usual_changes",
            score.alias("score"),
            F.when(score > 0, top_signal["signal"]).alias("main_signal"),
            (-score).alias("descending"),
        )
    )
    ranked = number_rows(scored, ["descending", "change_date", "changed_by"], "rank")
    return ranked.drop("descending")
