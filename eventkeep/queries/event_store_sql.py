"""The event store queries in DuckDB SQL. Unique users are exact here, and estimated there."""

from eventkeep.queries.retention_sql import build_retention_sql

_DAY_AND_TYPE = "event_time::DATE AS event_date, event_type"
_USERS = "count(DISTINCT user_id) AS unique_users"
_SPENT = "sum(points_spent)::BIGINT AS total_spent"
_ACTIONS = "count(*) AS total_actions"
_METRICS = f"{_USERS}, {_SPENT}, {_ACTIONS}"
_INSERT_DATE = "inserted_at::DATE AS insert_date"
_WITHIN_ROLLUP_TTL = "event_time::DATE + 180 > DATE '2024-08-01'"


def _group_by_day_and_type(columns: str, condition: str = "true") -> str:
    return f"SELECT {_DAY_AND_TYPE}, {columns} FROM user_events WHERE {condition} GROUP BY ALL"


DAILY_METRICS = _group_by_day_and_type(_METRICS)
INGESTED_METRICS = _group_by_day_and_type(f"{_METRICS}, count(*) AS raw_rows")
UNEXPIRED_METRICS = _group_by_day_and_type(_METRICS, _WITHIN_ROLLUP_TTL)
COMPACTED_METRICS = _group_by_day_and_type(
    f"count(DISTINCT inserted_at::DATE) AS partials_merged, {_METRICS}"
)
BACKFILLED_METRICS = _group_by_day_and_type(
    f"{_METRICS}, count(*) FILTER (inserted_at < '2024-05-01') AS backfilled_actions"
)
PARTIAL_UNIQUE_USERS = _group_by_day_and_type(f"{_INSERT_DATE}, {_USERS}")
PARTIAL_SPEND = _group_by_day_and_type(f"{_INSERT_DATE}, {_SPENT}")
PARTIAL_ACTIONS = _group_by_day_and_type(f"{_INSERT_DATE}, {_ACTIONS}")
MERGED_UNIQUE_USERS = _group_by_day_and_type(_USERS)
MERGED_SPEND = _group_by_day_and_type(_SPENT)
MERGED_ACTIONS = _group_by_day_and_type(_ACTIONS)

PERIOD_METRICS = f"""
WITH periods AS (
    SELECT 'week' AS period, date_trunc('week', event_time)::DATE AS period_start, *
    FROM user_events
    UNION ALL
    SELECT 'month', date_trunc('month', event_time)::DATE, * FROM user_events
)
SELECT period, period_start, event_type, {_METRICS}
FROM periods
GROUP BY period, period_start, ROLLUP (event_type)
"""

ROLLING_ACTIVE_USERS = """
WITH user_days AS (SELECT DISTINCT event_time::DATE AS day, user_id FROM user_events),
days AS (SELECT DISTINCT day AS event_date FROM user_days)
SELECT event_date,
       count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM days JOIN user_days ON day > event_date - 30 AND day <= event_date
GROUP BY event_date
"""

ALL_EVENTS = (
    "SELECT user_id, event_type, points_spent, event_time, inserted_at FROM user_events"
)

UNEXPIRED_EVENTS = (
    f"{ALL_EVENTS} WHERE event_time + INTERVAL 30 DAY > '2024-08-01 03:00:00'"
)

NIGHTLY_REPORT = f"""
WITH raw AS ({UNEXPIRED_EVENTS}),
totals AS (
    SELECT event_time::DATE AS event_date, {_ACTIONS}, {_SPENT}
    FROM user_events WHERE {_WITHIN_ROLLUP_TTL} GROUP BY ALL
)
SELECT totals.*,
       (SELECT count(*) FROM raw WHERE event_time::DATE = event_date) AS raw_rows,
       coalesce(total_users_day_0, 0) AS total_users_day_0,
       coalesce(returned_in_7_days, 0) AS returned_in_7_days,
       coalesce(retention_7d_percent, 0) AS retention_7d_percent
FROM totals LEFT JOIN ({build_retention_sql("raw")}) ON total_users_day_0_date = event_date
"""

DAY_EXTENTS = """
SELECT event_time::DATE AS event_date,
       count(*) AS row_count,
       sum(points_spent)::BIGINT AS total_spent,
       min(event_time) AS first_time,
       first(user_id ORDER BY event_time, user_id) AS first_user,
       max(event_time) AS last_time,
       last(user_id ORDER BY event_time, user_id) AS last_user,
       0::BIGINT AS unsorted_rows
FROM user_events
GROUP BY event_date
"""

EVENT_DATES = (
    "SELECT user_id, event_time, event_time::DATE AS event_date FROM user_events"
)

EVENT_EXPIRY_TIMES = """
SELECT user_id, event_time,
       event_time + INTERVAL 30 DAY AS raw_expires_at,
       event_time::DATE + 180 AS rollup_expires_on
FROM user_events
"""
