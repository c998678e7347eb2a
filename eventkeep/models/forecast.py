"""Forecast daily actions per event type using a linear trend and multiplicative weekly seasonality.

Days are indexed relative to the last training day, which is day 0. Every window partition and list
below holds one entry per calendar day for a single event type, regardless of event volume.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Pseudocount that shrinks each weekday factor towards 1, so that noise in rare event types is not
# mistaken for seasonality.
_PRIOR_ACTIONS = 20.0


def forecast_actions(
    daily_totals: DataFrame,
    cutoff_date: date,
    training_days: int = 180,
    horizon_days: int = 14,
    spike_quantile: float = 0.98,
) -> DataFrame:
    """Forecast the days after ``cutoff_date`` from the daily totals up to and including it.

    Each event type with actions in the training period gets a ``forecast_actions`` value per day.
    ``actual_actions`` is the held-out value from ``daily_totals`` and is never used for fitting.
    Training values are capped at ``spike_quantile`` so that spikes do not distort the trend.
    """
    day, actions = F.col("day"), F.col("actions")
    observed = F.when(day <= 0, actions)
    cap = F.percentile_approx(observed, spike_quantile).over(
        Window.partitionBy("event_type")
    )
    return (
        _build_daily_series(daily_totals, cutoff_date, 1 - training_days, horizon_days)
        .withColumn("learned", F.when(observed > cap, cap).otherwise(observed))
        .withColumn("trend", _fit_linear_trend(training_days))
        .withColumn("factor", _weekday_factor())
        .where(day > 0)
        .select(
            "event_type",
            F.date_add(F.lit(cutoff_date), day).alias("event_date"),
            (F.col("trend") * F.col("factor")).alias("forecast_actions"),
            actions.alias("actual_actions"),
        )
    )


def _build_daily_series(
    daily_totals: DataFrame, cutoff_date: date, start_day: int, end_day: int
) -> DataFrame:
    """Build a zero-filled daily ``actions`` series for each event type seen by day 0.

    The series runs from ``start_day`` to ``end_day``, inclusive.
    """
    day = F.col("day")
    return (
        daily_totals.withColumn("day", F.datediff("event_date", F.lit(cutoff_date)))
        .where(day.between(start_day, end_day))
        .groupBy("event_type")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(day, "total_actions"))).alias(
                "by_day"
            )
        )
        .where(F.array_min(F.map_keys("by_day")) <= 0)
        .withColumn("day", F.explode(F.sequence(F.lit(start_day), F.lit(end_day))))
        .select(
            "event_type",
            day,
            F.zeroifnull(F.try_element_at("by_day", day)).alias("actions"),
        )
    )


def _fit_linear_trend(n_days: int) -> Column:
    """Fit a least-squares line, clipped at 0. Integer sums make it independent of task order."""
    day = F.col("day")
    by_type = Window.partitionBy("event_type")
    mean_day = (1 - n_days) / 2
    sum_sq_dev = n_days * (n_days**2 - 1) / 12
    sum_y = F.sum("learned").over(by_type)
    sum_xy = F.sum(F.col("learned") * day).over(by_type)
    slope = F.zeroifnull(F.try_divide(sum_xy - sum_y * mean_day, F.lit(sum_sq_dev)))
    return F.greatest(sum_y / n_days + slope * (day - mean_day), F.lit(0.0))


def _weekday_factor() -> Column:
    """Return the smoothed ratio of training actions to the trend for the row's weekday."""
    weekday_window = Window.partitionBy("event_type", F.pmod("day", 7)).orderBy("day")
    observed = F.sum("learned").over(weekday_window)
    expected = F.sum(F.when(F.isnotnull("learned"), F.col("trend"))).over(
        weekday_window
    )
    return (F.zeroifnull(observed) + _PRIOR_ACTIONS) / (
        F.zeroifnull(expected) + _PRIOR_ACTIONS
    )
