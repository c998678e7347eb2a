"""The consumer queries in DuckDB SQL."""

_CHECKED = """
WITH texts AS (SELECT *, try(decode(payload)) AS text FROM topic_messages),
bodies AS (SELECT *, if(json_valid(text), text, NULL) AS body FROM texts),
typed AS (
    SELECT *, coalesce(json_type(body, '$.user'), 'NULL') AS user_type,
           coalesce(json_type(body, '$.event'), 'NULL') AS event_kind,
           coalesce(json_type(body, '$.timestamp'), 'NULL') AS time_type
    FROM bodies
)
SELECT msg_partition, msg_offset, payload,
       if(user_type = 'VARCHAR', body ->> '$.user', NULL) AS "user",
       if(event_kind = 'VARCHAR', body ->> '$.event', NULL) AS event,
       if(time_type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), body ->> '$.timestamp', NULL)::DOUBLE
           AS seconds,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN 'NULL' IN (user_type, event_kind, time_type) THEN 'missing_field'
            WHEN user_type <> 'VARCHAR' OR event_kind <> 'VARCHAR' OR seconds IS NULL
                THEN 'wrong_type'
            WHEN seconds < 0 OR seconds >= 4294967296 THEN 'out_of_range' END AS reason
FROM typed
"""

VALID_MESSAGES = f"""
SELECT msg_partition, msg_offset, c."user" AS username, event AS event_type,
       make_timestamp(round(seconds * 1e6)::BIGINT) AS exact_time,
       make_timestamp(floor(seconds)::BIGINT * 1000000) AS event_time
FROM ({_CHECKED}) c
WHERE reason IS NULL
"""

ALL_MESSAGES = (
    "SELECT msg_partition, msg_offset, appended_at, payload FROM topic_messages"
)

DECODED_MESSAGES = f"""
SELECT msg_partition, msg_offset, c."user", event, seconds AS "timestamp", reason
FROM ({_CHECKED}) c
"""

REJECTED_MESSAGES = f"""
SELECT msg_partition, msg_offset, payload, reason FROM ({_CHECKED}) WHERE reason IS NOT NULL
"""

MESSAGE_TIMES = (
    f"SELECT msg_partition, msg_offset, exact_time, event_time FROM ({VALID_MESSAGES})"
)

LANDED_LOGINS = f"SELECT username, event_type, event_time FROM ({VALID_MESSAGES})"

DISTINCT_LOGINS = f"""
SELECT DISTINCT username, event_type, exact_time, date_trunc('second', exact_time) AS event_time
FROM ({VALID_MESSAGES})
"""

HOURLY_LOGIN_METRICS = f"""
SELECT date_trunc('hour', event_time) AS hour_start, event_type,
       count(DISTINCT username) AS unique_users, count(*) AS total_actions
FROM ({VALID_MESSAGES})
GROUP BY ALL
"""

MESSAGES_PER_RUN = """
SELECT msg_partition, if(appended_at < '2024-07-15', 1, 2) AS run_no, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes
FROM topic_messages
GROUP BY ALL
"""
