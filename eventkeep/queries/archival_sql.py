"""DuckDB SQL equivalents of the archival and document export queries."""

_RUN_TIME = "TIMESTAMP '2024-08-01 03:00:00'"
_IS_ESTABLISHED = f"user_info.registration_date <= {_RUN_TIME} - INTERVAL 30 DAY"
_IDLE_CUTOFF = f"{_RUN_TIME} - INTERVAL 14 DAY"
_SUMMARY_COLUMNS = (
    "_id, user_id, event_time, user_info.registration_date AS registration_date"
)

INACTIVE_USERS = f"""
SELECT user_id, max(event_time) AS last_event
FROM user_docs WHERE {_IS_ESTABLISHED}
GROUP BY user_id HAVING last_event <= {_IDLE_CUTOFF}
"""

_INACTIVE_USER_DOCUMENTS = f"""
SELECT d.* FROM user_docs d JOIN ({INACTIVE_USERS}) u ON d.user_id IS NOT DISTINCT FROM u.user_id
"""

COLLECTIONS_AFTER_ARCHIVAL = f"""
WITH moving AS ({_INACTIVE_USER_DOCUMENTS})
SELECT 'live' AS collection, _id, user_id, event_time, false AS moved
FROM user_docs ANTI JOIN moving USING (_id)
UNION ALL
SELECT 'archive', _id, user_id, event_time, false FROM archived_docs ANTI JOIN moving USING (_id)
UNION ALL
SELECT 'archive', _id, user_id, event_time, true FROM moving
"""

INACTIVE_USER_COUNT = f"""
SELECT '2024-08-01' AS date, count(*) AS archived_users_count FROM ({INACTIVE_USERS})
"""

WRITTEN_REPORT = f"{INACTIVE_USER_COUNT} HAVING count(*) > 0"

SIZES_AFTER_ARCHIVAL = f"""
WITH stored AS ({COLLECTIONS_AFTER_ARCHIVAL})
SELECT *,
       (SELECT count(*) FROM stored WHERE collection = 'live') AS live_docs,
       (SELECT count(*) FROM stored WHERE collection = 'archive') AS archive_docs,
       (SELECT count(*) - count(DISTINCT _id) FROM stored) AS docs_in_both
FROM ({INACTIVE_USER_COUNT})
"""

DAILY_BACKFILL = f"""
WITH runs AS (SELECT {_RUN_TIME} - to_days(range) AS run_time FROM range(31)),
verdicts AS (
    SELECT user_id, run_time
    FROM user_docs JOIN runs ON user_info.registration_date <= run_time - INTERVAL 30 DAY
    GROUP BY user_id, run_time HAVING max(event_time) <= run_time - INTERVAL 14 DAY
),
moves AS (
    SELECT _id, d.user_id, min(run_time) AS moved_at
    FROM user_docs d JOIN verdicts v ON d.user_id IS NOT DISTINCT FROM v.user_id GROUP BY ALL
)
SELECT run_time::DATE AS run_date,
       (SELECT count(DISTINCT [user_id]) FROM moves WHERE moved_at = run_time)
           AS archived_users_count,
       (SELECT count(*) FROM moves WHERE moved_at = run_time) AS moved_docs,
       (SELECT count(*) FROM user_docs) - (SELECT count(*) FROM moves WHERE moved_at <= run_time)
           AS live_docs,
       (SELECT count(*) FROM archived_docs)
           + (SELECT count(*) FROM moves ANTI JOIN archived_docs USING (_id)
              WHERE moved_at <= run_time) AS archive_docs
FROM runs
"""

RESTORED_DOCUMENTS = f"""
SELECT _id, user_id, event_time,
       if(_id IN (SELECT _id FROM user_docs), 'already_live', 'restored') AS outcome
FROM archived_docs
WHERE user_id IN (SELECT user_id FROM user_docs WHERE event_time > {_IDLE_CUTOFF})
"""

UPSERTED_ARCHIVE = """
SELECT d.*, a.note FROM user_docs d LEFT JOIN archived_docs a USING (_id)
UNION ALL BY NAME
SELECT * FROM archived_docs ANTI JOIN user_docs USING (_id)
"""

ARCHIVAL_CANDIDATES = f"""
SELECT user_id,
       max(event_time) FILTER ({_IS_ESTABLISHED}) AS last_event,
       list(_id ORDER BY _id) FILTER ({_IS_ESTABLISHED}) AS doc_ids,
       count(*) AS docs_to_move,
       count(*) FILTER (event_time > {_IDLE_CUTOFF}) AS recent_docs
FROM user_docs
GROUP BY user_id HAVING last_event <= {_IDLE_CUTOFF}
"""

POLICY_PREVIEW = f"""
WITH rules AS (
    SELECT registered_days, unnest([7, 14, 30, 60]) AS idle_days
    FROM (SELECT unnest([14, 30, 60, 90]) AS registered_days)
),
verdicts AS (
    SELECT registered_days, idle_days, count(*) AS documents,
           max(event_time) FILTER (
               user_info.registration_date <= {_RUN_TIME} - to_days(registered_days)
           ) <= {_RUN_TIME} - to_days(idle_days) AS inactive,
           max(event_time) > {_RUN_TIME} - to_days(idle_days) AS recent
    FROM rules LEFT JOIN user_docs ON true
    GROUP BY registered_days, idle_days, user_id
)
SELECT registered_days, idle_days,
       count(*) FILTER (inactive) AS inactive_users,
       coalesce(sum(documents) FILTER (inactive), 0)::BIGINT AS docs_to_move,
       count(*) FILTER (inactive AND recent) AS recently_active_users
FROM verdicts
GROUP BY ALL
"""

OVERLAP = """
SELECT _id, d.user_id,
       list_filter([
           if(d.user_id IS DISTINCT FROM a.user_id, 'user_id', ''),
           if(d.event_type IS DISTINCT FROM a.event_type, 'event_type', ''),
           if(d.event_time IS DISTINCT FROM a.event_time, 'event_time', ''),
           if(d.user_info.email IS DISTINCT FROM a.user_info.email, 'user_info.email', ''),
           if(d.user_info.registration_date IS DISTINCT FROM a.user_info.registration_date,
              'user_info.registration_date', ''),
           if(d.detail IS DISTINCT FROM a.detail, 'detail', '')
       ], lambda field: field <> '') AS differing_fields,
       len(differing_fields) = 0 AS identical
FROM user_docs d JOIN archived_docs a USING (_id)
"""

USER_ACTIVITY = f"""
SELECT user_id, count(*) AS documents, max(event_time) AS last_seen,
       max(event_time) FILTER ({_IS_ESTABLISHED}) AS last_event,
       coalesce(last_event <= {_IDLE_CUTOFF}, false) AS inactive
FROM user_docs
GROUP BY user_id
"""

DOCUMENT_USER_INFO = "SELECT _id, user_info.* FROM user_docs"

ESTABLISHED_DOCUMENTS = (
    f"SELECT {_SUMMARY_COLUMNS} FROM user_docs WHERE {_IS_ESTABLISHED}"
)

LAST_EVENT_PER_USER = (
    "SELECT user_id, max(event_time) AS last_event FROM user_docs GROUP BY ALL"
)

DOCUMENTS_TO_ARCHIVE = f"SELECT {_SUMMARY_COLUMNS} FROM ({_INACTIVE_USER_DOCUMENTS})"

REMAINING_DOCUMENTS = f"SELECT {_SUMMARY_COLUMNS} FROM user_docs ANTI JOIN ({_INACTIVE_USER_DOCUMENTS}) USING (_id)"

DOCUMENT_ID_PAGES = """
SELECT user_id, page, list(_id ORDER BY _id) AS doc_ids
FROM (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY _id) + 999) // 1000 AS page
      FROM user_docs)
GROUP BY user_id, page
"""


def _json_string_sql(path: str) -> str:
    return f"if(json_type(doc, '{path}') = 'VARCHAR', doc ->> '{path}', NULL)"


def _time(path: str) -> str:
    pattern = r"^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)Z$"
    return f"try_cast(regexp_extract({_json_string_sql(path + '/$date')}, '{pattern}', 1) AS TIMESTAMP)"


_OBJECT_LINES = """
SELECT line_no, if(json_type(text) = 'OBJECT', text, NULL)::JSON AS doc
FROM (SELECT line_no, if(json_valid(line_text), line_text, NULL) AS text FROM doc_export_lines)
"""

_EXPORTED_DOCUMENTS = f"""
SELECT line_no, json_keys(doc) AS present, {_json_string_sql("/_id/$oid")} AS _id,
       if(json_type(doc, '/user_id') IN ('BIGINT', 'UBIGINT'),
          try_cast(doc ->> '/user_id' AS BIGINT), NULL) AS user_id,
       {_json_string_sql("/event_type")} AS event_type,
       {_time("/event_time")} AS event_time,
       {_json_string_sql("/user_info/email")} AS email,
       {_time("/user_info/registration_date")} AS registration_date,
       {_json_string_sql("/detail")} AS detail
FROM ({_OBJECT_LINES})
WHERE _id IS NOT NULL
"""

SCANNED_LINES = f"""
SELECT line_no,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN _id IS NULL THEN 'no_id' ELSE 'ok' END AS status,
       _id, user_id, event_type, event_time, email, registration_date
FROM ({_OBJECT_LINES}) LEFT JOIN ({_EXPORTED_DOCUMENTS}) USING (line_no)
"""


def _last_value_sql(column: str, json_key: str | None = None) -> str:
    has_field = f"line_no IS NULL OR list_contains(present, '{json_key or column}')"
    return (
        f"last({column} ORDER BY line_no NULLS FIRST) FILTER ({has_field}) AS {column}"
    )


PATCHED_ARCHIVE = f"""
SELECT _id, {_last_value_sql("user_id")}, {_last_value_sql("event_type")},
       {_last_value_sql("event_time")}, {_last_value_sql("email", "user_info")},
       {_last_value_sql("registration_date", "user_info")}, {_last_value_sql("detail")},
       max(note) AS note
FROM (SELECT *, user_info.* FROM archived_docs UNION ALL BY NAME {_EXPORTED_DOCUMENTS})
GROUP BY _id
"""

SCHEMA_PROFILE = f"""
WITH RECURSIVE docs AS (SELECT * FROM ({_OBJECT_LINES}) WHERE doc IS NOT NULL),
fields AS (
    SELECT line_no, NULL::VARCHAR AS field_path, doc AS content, 'OBJECT' AS kind FROM docs
    UNION ALL
    SELECT line_no, concat_ws('.', field_path, entry.key), entry.value, entry.type
    FROM fields, json_each(content) entry
    WHERE kind = 'OBJECT'
)
SELECT field_path,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(DISTINCT line_no) AS documents,
       documents / (SELECT count(*) FROM docs) AS share
FROM fields
WHERE field_path IS NOT NULL
GROUP BY 1, 2
"""
