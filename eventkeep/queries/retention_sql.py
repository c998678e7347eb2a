"""The retention queries in DuckDB SQL, written with plain self-joins."""

_PERCENT = "round_even(100.0::DOUBLE * {} / {}, 0)"

ACTIVE_USER_DAYS = (
    "SELECT DISTINCT event_time::DATE AS event_date, user_id FROM user_events"
)


def build_retention_sql(events_table: str) -> str:
    """Build the seven-day retention query over the relation named by ``events_table``."""
    return f"""
    WITH user_days AS (SELECT DISTINCT event_time::DATE AS day, user_id FROM {events_table})
    SELECT a.day AS total_users_day_0_date,
           count(DISTINCT a.user_id) AS total_users_day_0,
           count(DISTINCT b.user_id) AS returned_in_7_days,
           {_PERCENT.format("returned_in_7_days", "total_users_day_0")} AS retention_7d_percent
    FROM user_days a
    LEFT JOIN user_days b ON a.user_id = b.user_id AND b.day - a.day BETWEEN 1 AND 7
    GROUP BY a.day
    """


SEVEN_DAY_RETENTION = build_retention_sql("user_events")

COHORT_RETENTION = f"""
SELECT * FROM ({SEVEN_DAY_RETENTION}) t(event_date, cohort_users, returned_users, retention_percent)
"""

COHORT_SIZES = f"SELECT event_date, cohort_users FROM ({COHORT_RETENTION})"

COHORT_RETURNS = (
    f"SELECT event_date, cohort_users, returned_users FROM ({COHORT_RETENTION})"
)

RETURN_VISITS = f"""
WITH user_days AS ({ACTIVE_USER_DAYS})
SELECT a.event_date, a.user_id, b.event_date AS return_date
FROM user_days a
JOIN user_days b ON a.user_id = b.user_id AND b.event_date - a.event_date BETWEEN 1 AND 7
"""

RETURNING_USERS = f"SELECT DISTINCT event_date, user_id FROM ({RETURN_VISITS})"

WEEKLY_COHORTS = f"""
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS week FROM user_events
),
members AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_no, cohort_users,
       count(*) AS active_users,
       {_PERCENT.format("active_users", "cohort_users")} AS retention_percent
FROM weeks JOIN members USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week_no, cohort_users
"""

RETENTION_BY_TYPE = f"""
WITH user_days AS ({ACTIVE_USER_DAYS}),
members AS (
    SELECT DISTINCT event_time::DATE AS event_date, event_type, user_id,
           unnest([1, 7, 14, 30]) AS horizon_days
    FROM user_events
)
SELECT a.event_date, event_type, horizon_days,
       count(DISTINCT a.user_id) AS cohort_users,
       count(DISTINCT b.user_id) AS returned_users,
       {_PERCENT.format("returned_users", "cohort_users")} AS retention_percent
FROM members a
LEFT JOIN user_days b
  ON a.user_id = b.user_id
 AND b.event_date > a.event_date AND b.event_date <= a.event_date + horizon_days
GROUP BY a.event_date, event_type, horizon_days
"""

DAILY_LIFECYCLE = f"""
WITH user_days AS ({ACTIVE_USER_DAYS}),
visits AS (
    SELECT event_date,
           event_date - (SELECT max(b.event_date) FROM user_days b
                         WHERE b.user_id = a.user_id AND b.event_date < a.event_date) AS pause
    FROM user_days a
),
lapses AS (
    SELECT event_date + 14 AS lapse_date FROM user_days a
    WHERE NOT EXISTS (SELECT 1 FROM user_days b
                      WHERE b.user_id = a.user_id AND b.event_date - a.event_date BETWEEN 1 AND 14)
)
SELECT event_date,
       count(*) AS active_users,
       count(*) FILTER (pause IS NULL) AS new_users,
       count(*) FILTER (pause <= 14) AS continuing_users,
       count(*) FILTER (pause > 14) AS reactivated_users,
       (SELECT count(*) FROM lapses WHERE lapse_date = event_date) AS lapsed_users
FROM visits
GROUP BY event_date
"""
