"""DuckDB SQL equivalents of the audit queries."""

_FIELDS = ("name", "email", "role")
_COLUMNS = "user_id, changed_at, changed_by, field_changed, old_value, new_value"
_CHAIN_WINDOW = "PARTITION BY user_id, field_changed ORDER BY changed_at, id"

FULL_LOG = f"SELECT id, {_COLUMNS} FROM users_audit"

_VALID_CHANGES = f"""
{FULL_LOG} WHERE user_id IS NOT NULL AND changed_at IS NOT NULL AND field_changed IN {_FIELDS}
"""


def _for_each_field(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(field=field) for field in _FIELDS)


FIELD_CHANGES = _for_each_field(
    """
    SELECT update_seq, old_id AS user_id, changed_at, changed_by, '{field}' AS field_changed,
           old_row.{field} AS old_value, new_row.{field} AS new_value
    FROM user_updates WHERE old_row.{field} IS DISTINCT FROM new_row.{field}
    """,
    separator="UNION",
)

CHANGED_FIELD_FLAGS = f"""
SELECT update_seq,
       {_for_each_field("old_row.{field} IS DISTINCT FROM new_row.{field} AS {field}_changed")}
FROM user_updates
"""

EXTENDED_LOG = f"""
{FULL_LOG}
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM users_audit)
           + row_number() OVER (ORDER BY update_seq, list_position({list(_FIELDS)}, field_changed)),
       {_COLUMNS}
FROM ({FIELD_CHANGES})
"""

LAST_LOGGED_DAY = f"{FULL_LOG} WHERE changed_at::DATE = '2024-06-30'"

DAILY_EXPORT = f"""
SELECT *, 'user_audit_export_2024-07-01.csv' AS export_name FROM ({LAST_LOGGED_DAY})
"""

EXPORT_OF_EXTENDED_LOG = (
    f"SELECT * FROM ({EXTENDED_LOG}) WHERE changed_at::DATE = '2024-07-31'"
)

EXPORT_NAMES = """
SELECT id, 'user_audit_export_' || (changed_at::DATE + 1) || '.csv' AS export_name FROM users_audit
"""

BACKFILLED_EXPORTS = """
SELECT run_date, 'user_audit_export_' || run_date || '.csv' AS export_name, count(id) AS row_count,
       first(id ORDER BY changed_at, id) AS first_id, last(id ORDER BY changed_at, id) AS last_id
FROM (SELECT range::DATE AS run_date
      FROM range(DATE '2024-01-02', DATE '2024-07-03', INTERVAL 1 DAY))
LEFT JOIN users_audit ON changed_at::DATE + 1 = run_date
GROUP BY run_date
"""

_FIRST_OLD_VALUE = (
    "first([old_value] ORDER BY changed_at, c.id) FILTER (field_changed = '{field}')"
)

USERS_AS_OF_APRIL = f"""
SELECT u.id,
       {_for_each_field("coalesce(" + _FIRST_OLD_VALUE + ", [u.{field}])[1] AS {field}")},
       count(c.id) AS changes_undone
FROM app_users u LEFT JOIN ({_VALID_CHANGES}) c ON c.user_id = u.id AND changed_at > '2024-04-01'
GROUP BY u.id, u.name, u.email, u.role
"""

_VALUE_OF_VERSION = """
coalesce(
    last_value(if(field_changed = '{field}', [new_value], NULL) IGNORE NULLS) OVER so_far,
    first_value(if(field_changed = '{field}', [old_value], NULL) IGNORE NULLS) OVER whole,
    [u.{field}]
)[1] AS {field}
"""

USER_VERSIONS = f"""
SELECT user_id, changed_at AS valid_from, lead(changed_at) OVER so_far AS valid_to,
       {_for_each_field(_VALUE_OF_VERSION)}
FROM ({_VALID_CHANGES}) c LEFT JOIN app_users u ON u.id = c.user_id
WINDOW so_far AS (PARTITION BY user_id ORDER BY changed_at, c.id),
       whole AS (PARTITION BY user_id ORDER BY changed_at, c.id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY valid_to IS DISTINCT FROM valid_from
"""

METRICS_BY_ROLE = f"""
WITH changes AS (
    SELECT user_id, changed_at, 0 AS source, id AS seq, old_value, new_value
    FROM ({_VALID_CHANGES}) WHERE field_changed = 'role'
    UNION ALL
    SELECT user_id, changed_at, 1, update_seq, old_value, new_value
    FROM ({FIELD_CHANGES}) WHERE field_changed = 'role'
),
taken AS (
    SELECT user_id, changed_at, last([new_value] ORDER BY source, seq) AS taken
    FROM changes GROUP BY user_id, changed_at
),
original AS (
    SELECT user_id, first([old_value] ORDER BY changed_at, source, seq) AS original
    FROM changes GROUP BY user_id
)
SELECT event_time::DATE AS event_date, coalesce(t.taken, o.original, [u.role])[1] AS role,
       count(DISTINCT e.user_id) AS unique_users, count(*) AS total_actions,
       sum(points_spent)::BIGINT AS total_spent
FROM user_events e
ASOF LEFT JOIN taken t ON t.user_id = e.user_id AND t.changed_at <= e.event_time
LEFT JOIN original o ON o.user_id = e.user_id
LEFT JOIN app_users u ON u.id = e.user_id
GROUP BY 1, 2
"""

BROKEN_CHAINS = f"""
WITH chained AS (
    SELECT *, lead(id) OVER ({_CHAIN_WINDOW}) AS next_id, lead(old_value) OVER ({_CHAIN_WINDOW}) AS next_value
    FROM ({_VALID_CHANGES})
),
compared AS (
    SELECT c.*, u.id IS NULL AS no_user,
           CASE WHEN next_id IS NOT NULL THEN next_value
                {_for_each_field("WHEN field_changed = '{field}' THEN u.{field}", " ")}
           END AS found_value
    FROM chained c LEFT JOIN app_users u ON u.id = c.user_id
)
SELECT id, user_id, field_changed,
       CASE WHEN next_id IS NOT NULL THEN 'gap' WHEN no_user THEN 'no_user' ELSE 'drift' END
           AS problem,
       new_value, found_value, next_id
FROM compared
WHERE problem = 'no_user' OR new_value IS DISTINCT FROM found_value
"""

REVERTED_CHANGES = f"""
SELECT id, user_id, field_changed, new_value AS temporary_value, changed_at, changed_by,
       lead(id) OVER chain AS revert_id,
       lead(changed_at) OVER chain AS reverted_at,
       lead(changed_by) OVER chain AS reverted_by
FROM ({_VALID_CHANGES})
WINDOW chain AS ({_CHAIN_WINDOW})
QUALIFY old_value IS DISTINCT FROM new_value
    AND old_value IS NOT DISTINCT FROM lead(new_value) OVER chain
    AND reverted_at <= changed_at + INTERVAL 24 HOUR
"""

ROLE_TRANSITIONS = f"""
SELECT old_value AS from_role, new_value AS to_role, count(*) AS changes,
       count(DISTINCT user_id) AS users_changed, avg(held) / 1e6 AS avg_held_seconds
FROM (SELECT *, epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER ({_CHAIN_WINDOW}) AS held
      FROM ({_VALID_CHANGES}) WHERE field_changed = 'role')
GROUP BY ALL
"""

ACTOR_ACTIVITY = f"""
SELECT changed_at::DATE AS change_date, changed_by, count(*) AS changes,
       count(DISTINCT user_id) AS users_changed,
       {_for_each_field("count(*) FILTER (field_changed = '{field}') AS {field}_changes")},
       max(burst) AS largest_burst
FROM (SELECT *, count(*) OVER (PARTITION BY changed_by, changed_at) AS burst FROM users_audit)
GROUP BY ALL
"""
