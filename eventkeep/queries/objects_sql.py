"""The bucket queries in DuckDB SQL."""

_FILE_NAME = "split_part(local_path, '/', -1)"
_EXPIRES_AT = "(last_modified::DATE + 4)::TIMESTAMP"

_CURRENT_VERSIONS = """
SELECT * FROM bucket_objects
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY last_modified DESC, write_seq DESC) = 1
"""

PUT_KEYS = f"""
SELECT request_id, local_path, {_FILE_NAME} AS object_key
FROM object_requests WHERE operation = 'put'
"""

VALID_PUTS = f"""
SELECT request_id, {_FILE_NAME} AS object_key, content
FROM object_requests WHERE operation = 'put' AND content IS NOT NULL AND {_FILE_NAME} <> ''
"""

INGESTED_VERSIONS = f"""
SELECT request_id, object_key, octet_length(content) AS size_bytes, sha256(content) AS sha256,
       TIMESTAMP '2024-08-01 03:00:00' AS last_modified,
       (SELECT coalesce(max(write_seq), 0) FROM bucket_objects)
           + 1
           + (request_id - min(request_id) OVER ()) AS write_seq
FROM ({VALID_PUTS})
"""

SYNC_ACTIONS = f"""
SELECT object_key, request_id, octet_length(p.content) AS size_bytes,
       CASE WHEN write_seq IS NULL THEN 'new'
            WHEN p.content = c.content THEN 'unchanged' ELSE 'changed' END AS action,
       write_seq AS compared_write_seq
FROM ({VALID_PUTS}) p LEFT JOIN ({_CURRENT_VERSIONS}) c USING (object_key)
QUALIFY request_id = max(request_id) OVER (PARTITION BY object_key)
"""

FETCHED_CONTENTS = f"""
SELECT object_key, write_seq, content FROM ({_CURRENT_VERSIONS})
WHERE object_key IN (SELECT object_key FROM object_requests WHERE operation = 'get')
"""

CATALOG = f"""
SELECT object_key, write_seq, last_modified, octet_length(content) AS size_bytes,
       {_EXPIRES_AT} AS expires_at, versions, stored_bytes
FROM ({_CURRENT_VERSIONS})
JOIN (SELECT object_key, count(*) AS versions, sum(octet_length(content))::BIGINT AS stored_bytes
      FROM bucket_objects GROUP BY object_key) USING (object_key)
"""

LIVE_KEYS = f"""
SELECT * EXCLUDE (stored_bytes) FROM ({CATALOG}) WHERE expires_at > '2024-08-01 03:00:00'
"""

PREFIX_LISTINGS = """
SELECT prefix, object_key
FROM (SELECT DISTINCT coalesce(object_key, '') AS prefix
      FROM object_requests WHERE operation = 'list')
JOIN (SELECT DISTINCT object_key FROM bucket_objects) ON starts_with(object_key, prefix)
"""

EXISTENCE_CHECKS = """
SELECT request_id, object_key,
       EXISTS (SELECT 1 FROM bucket_objects b WHERE b.object_key = r.object_key) AS found
FROM object_requests r
WHERE operation = 'head'
"""

VERSION_HISTORY = """
SELECT write_seq, object_key, last_modified,
       row_number() OVER versions AS version,
       lead(write_seq) OVER versions IS NULL AS is_latest,
       lead(last_modified) OVER versions AS replaced_at,
       octet_length(content) AS size_bytes
FROM bucket_objects
WINDOW versions AS (PARTITION BY object_key ORDER BY last_modified, write_seq)
"""

UNPRUNED_VERSIONS = f"""
SELECT write_seq, object_key, last_modified, size_bytes FROM ({VERSION_HISTORY})
WHERE is_latest OR replaced_at >= '2024-07-29'
"""

READS_AS_OF = f"""
SELECT request_id, r.object_key,
       CASE WHEN write_seq IS NULL THEN 'missing'
            WHEN requested_at >= {_EXPIRES_AT} THEN 'expired' ELSE 'served' END AS status,
       write_seq, octet_length(b.content) AS size_bytes
FROM object_requests r
LEFT JOIN bucket_objects b ON b.object_key = r.object_key AND last_modified <= requested_at
WHERE operation = 'get'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY last_modified DESC, write_seq DESC) = 1
"""

STORAGE_BY_DAY = """
WITH sized AS (
    SELECT *, last_modified::DATE AS day, octet_length(content) AS size FROM bucket_objects
),
days AS (
    SELECT day AS write_date, count(*) AS writes, sum(size)::BIGINT AS bytes_written,
           sum(sum(size)) OVER (ORDER BY day)::BIGINT AS stored_bytes
    FROM sized GROUP BY day
),
live AS (
    SELECT write_date, last(size ORDER BY last_modified, write_seq) AS size
    FROM days JOIN sized ON day BETWEEN write_date - 3 AND write_date
    GROUP BY write_date, object_key
)
SELECT days.*, count(*) AS live_keys, sum(size)::BIGINT AS live_bytes
FROM days JOIN live USING (write_date)
GROUP BY ALL
"""

DUPLICATE_CONTENT = """
SELECT sha256(content) AS sha256, octet_length(content) AS size_bytes, count(*) AS versions,
       count(DISTINCT object_key) AS distinct_keys, min(write_seq) AS first_write_seq,
       octet_length(content) * (count(*) - 1) AS wasted_bytes
FROM bucket_objects
GROUP BY content HAVING count(*) > 1
"""

ROLLED_BACK_KEYS = """
WITH current AS (
    SELECT *, count(*) OVER (PARTITION BY object_key) AS versions FROM bucket_objects
    QUALIFY row_number() OVER (PARTITION BY object_key
                               ORDER BY last_modified DESC, write_seq DESC) = 1
),
wanted AS (
    SELECT * FROM bucket_objects WHERE last_modified <= '2024-07-30'
    QUALIFY row_number() OVER (PARTITION BY object_key
                               ORDER BY last_modified DESC, write_seq DESC) = 1
)
SELECT object_key,
       CASE WHEN w.write_seq IS NULL THEN 'newer'
            WHEN w.content = c.content THEN 'unchanged' ELSE 'restored' END AS action,
       w.write_seq AS wanted_write_seq,
       c.versions + (action = 'restored')::INT AS versions,
       octet_length(coalesce(w.content, c.content)) AS size_bytes,
       sha256(coalesce(w.content, c.content)) AS sha256
FROM current c LEFT JOIN wanted w USING (object_key)
"""
