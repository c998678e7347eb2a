"""The outbox and publisher queries in DuckDB SQL."""

from eventkeep.queries.consumers_sql import VALID_MESSAGES

_SENDABLE = "NOT sent_to_kafka AND event_time IS NOT NULL"
_EPOCH_SECONDS = "epoch_us(event_time) / 1e6"

PENDING_ROWS = "SELECT * FROM login_outbox WHERE NOT sent_to_kafka"

OUTBOX_EPOCH_SECONDS = (
    f"SELECT event_time, {_EPOCH_SECONDS} AS epoch_seconds FROM login_outbox"
)

OUTBOX_MESSAGES = f"""
SELECT username AS "user", event_type AS event, {_EPOCH_SECONDS} AS "timestamp" FROM login_outbox
"""

PUBLISHED_MESSAGES = f"{OUTBOX_MESSAGES} WHERE {_SENDABLE}"

VALID_LOGINS = """
SELECT username, event_type, date_trunc('second', o.event_time) AS event_time
FROM login_outbox o
WHERE username IS NOT NULL AND event_type IS NOT NULL
  AND o.event_time >= '1970-01-01' AND o.event_time < '2106-02-07 06:28:16'
"""

RELAYED_LOGINS = f"""
SELECT *, count(*) AS copies
FROM (
    {VALID_LOGINS} AND NOT sent_to_kafka
    UNION ALL
    SELECT username, event_type, event_time FROM ({VALID_MESSAGES})
)
GROUP BY ALL
"""

RESENT_EVENTS = f"""
SELECT username, event_type, event_time,
       count(*) AS pending_rows, 2 * count(*) AS messages, 0::BIGINT AS still_pending
FROM login_outbox
WHERE {_SENDABLE}
GROUP BY username, event_type, event_time
"""

MARKED_OUTBOX = """
SELECT username, event_type, event_time,
       if(EXISTS (SELECT 1 FROM login_outbox p
                  WHERE NOT p.sent_to_kafka AND p.event_time = o.event_time
                    AND p.username IS NOT DISTINCT FROM o.username
                    AND p.event_type IS NOT DISTINCT FROM o.event_type),
          true, o.sent_to_kafka) AS sent_to_kafka
FROM login_outbox o
"""

OUTBOX_BACKLOG = """
SELECT event_time::DATE AS event_date,
       CASE WHEN sent_to_kafka THEN 'sent'
            WHEN sent_to_kafka IS NULL THEN 'no_flag'
            WHEN event_time IS NULL THEN 'no_time'
            WHEN username IS NULL OR event_type IS NULL THEN 'incomplete'
            ELSE 'pending' END AS state,
       count(*) AS row_count, count(DISTINCT username) AS usernames, min(event_time) AS oldest_time
FROM login_outbox
GROUP BY ALL
"""

RECONCILIATION = f"""
WITH written AS (
    SELECT username, event_type, event_time,
           count(*) AS written, count(*) FILTER (sent_to_kafka) AS flagged
    FROM login_outbox
    WHERE username IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
delivered AS (
    SELECT username, event_type, exact_time AS event_time, count(*) AS delivered
    FROM ({VALID_MESSAGES}) GROUP BY username, event_type, exact_time
)
SELECT username, event_type, event_time,
       coalesce(written, 0) AS outbox_rows,
       coalesce(flagged, 0) AS flagged_rows,
       coalesce(delivered, 0) AS messages,
       CASE WHEN outbox_rows = 0 THEN 'unknown'
            WHEN messages < flagged_rows THEN 'lost'
            WHEN flagged_rows = 0 THEN 'unflagged'
            ELSE 'repeated' END AS problem
FROM written FULL JOIN delivered USING (username, event_type, event_time)
WHERE messages <> flagged_rows
"""

LOST_EVENTS = f"""
SELECT username, event_type, event_time, flagged_rows - messages AS resent
FROM ({RECONCILIATION})
WHERE problem = 'lost' AND event_time >= '1970-01-01' AND event_time < '2106-02-07 06:28:16'
"""

OFFSET_GAPS = """
SELECT msg_partition,
       msg_offset + 1 AS first_missing,
       lead(msg_offset) OVER by_offset - 1 AS last_missing,
       last_missing - msg_offset AS missing_count,
       appended_at AS appended_before,
       lead(appended_at) OVER by_offset AS appended_after
FROM topic_messages
WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
"""
