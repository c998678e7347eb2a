"""DuckDB SQL equivalents of the activity queries that have exact results."""

DAILY_TOTALS = """
SELECT event_time::DATE AS event_date, event_type,
       count(*) AS total_actions, sum(points_spent)::BIGINT AS total_spent
FROM user_events
GROUP BY ALL
ORDER BY event_date, event_type
"""

METRICS_TREND = f"""
WITH totals AS ({DAILY_TOTALS})
SELECT a.event_date, a.event_type, a.total_actions, a.total_spent,
       sum(b.total_actions) FILTER (b.event_date > a.event_date - 7) / 7 AS actions_avg_7d,
       coalesce(max(b.total_actions) FILTER (b.event_date = a.event_date - 7), 0)
           AS actions_week_before,
       100.0::DOUBLE * (a.total_actions - actions_week_before) / nullif(actions_week_before, 0)
           AS change_percent,
       sum(b.total_spent)::BIGINT AS spent_to_date
FROM totals a JOIN totals b ON a.event_type = b.event_type AND b.event_date <= a.event_date
GROUP BY a.event_date, a.event_type, a.total_actions, a.total_spent
"""

LATE_EVENT_IMPACT = """
WITH events AS (
    SELECT *, inserted_at > event_time::DATE + INTERVAL 27 HOUR AS late FROM user_events
)
SELECT event_time::DATE AS event_date, event_type,
       count(*) AS total_actions,
       count(*) FILTER (late) AS late_actions,
       coalesce(sum(points_spent) FILTER (late), 0)::BIGINT AS late_spent,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (NOT late) AS late_only_users,
       count(*) - count(DISTINCT (user_id, points_spent, event_time)) AS repeated_actions
FROM events
GROUP BY ALL
"""

TOP_SPENDERS = """
WITH spenders AS (
    SELECT event_time::DATE AS event_date, user_id, sum(points_spent)::BIGINT AS total_spent
    FROM user_events GROUP BY ALL HAVING total_spent > 0
)
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY total_spent DESC, user_id)::INTEGER
           AS place,
       user_id, total_spent,
       total_spent / sum(total_spent) OVER (PARTITION BY event_date) AS share
FROM spenders
QUALIFY place <= 10
"""

HEAVY_USERS = """
SELECT date_trunc('month', event_time)::DATE AS event_month, user_id, count(*) AS actions,
       sum(count(*)) OVER (PARTITION BY event_month)::BIGINT AS month_actions
FROM user_events
GROUP BY event_month, user_id
QUALIFY actions * 1000 >= month_actions
"""

SESSIONS = """
WITH moments AS (
    SELECT user_id, event_time, count(*) AS actions, sum(points_spent) AS spent,
           event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                        + INTERVAL 30 MINUTE AS starts
    FROM user_events GROUP BY user_id, event_time
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM moments
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       sum(actions)::BIGINT AS actions, sum(spent)::BIGINT AS total_spent
FROM numbered
GROUP BY user_id, visit
"""

REGISTRATION_FUNNEL = """
WITH starts AS (
    SELECT user_id, min(event_time) AS started, started + INTERVAL 168 HOUR AS deadline
    FROM user_events WHERE event_type = 'registration' GROUP BY user_id
),
logins AS (
    SELECT *, (SELECT min(event_time) FROM user_events e
               WHERE e.user_id = starts.user_id AND event_type = 'login'
                 AND event_time > started AND event_time <= deadline) AS logged_in
    FROM starts
),
purchases AS (
    SELECT *, (SELECT min(event_time) FROM user_events e
               WHERE e.user_id = logins.user_id AND event_type = 'purchase'
                 AND event_time > logged_in AND event_time <= deadline) AS purchased
    FROM logins
)
SELECT started::DATE AS registration_date, count(*) AS registered_users,
       count(logged_in) AS logged_in_users, count(purchased) AS purchasing_users
FROM purchases
GROUP BY ALL
"""

SAME_DAY_SPEND_PERCENT = """
SELECT event_time::DATE AS event_date, event_type,
       CASE WHEN sum(points_spent) > 0
            THEN round_even(100.0::DOUBLE
                            * sum(if(inserted_at::DATE <= event_time::DATE, points_spent, 0))
                            / sum(points_spent), 0)
            ELSE 0 END AS same_day_percent
FROM user_events
GROUP BY event_date, event_type
"""
