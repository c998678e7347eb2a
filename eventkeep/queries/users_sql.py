"""DuckDB SQL queries for the users table."""

_OMITS_ID = "coalesce(list_contains(omitted, 'id'), false)"
_UPDATED_AT = """
if(list_contains(omitted, 'updated_at'), TIMESTAMP '2024-08-01 03:00:00', updated_at) AS updated_at
"""

INSERT_TIMESTAMPS = f"SELECT insert_seq, {_UPDATED_AT} FROM user_inserts"

USERS_AFTER_INSERT = f"""
WITH with_id AS (
    SELECT *, NULL::BIGINT AS insert_seq FROM app_users
    UNION ALL
    SELECT id, name, email, role, {_UPDATED_AT}, insert_seq
    FROM user_inserts ANTI JOIN app_users USING (id)
    WHERE NOT {_OMITS_ID} AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY insert_seq) = 1
)
SELECT * FROM with_id
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM with_id) + row_number() OVER (ORDER BY insert_seq),
       name, email, role, {_UPDATED_AT}, insert_seq
FROM user_inserts WHERE {_OMITS_ID}
"""

USERS_AFTER_IMPORT = """
SELECT id, name, email, role, NULL::BIGINT AS insert_seq FROM app_users
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM app_users) + row_number() OVER (ORDER BY insert_seq),
       name, email, role, insert_seq
FROM user_inserts
"""

PRIMARY_KEY_CONFLICTS = f"""
SELECT id, if(id IS NULL, 'null_key', 'duplicate_key') AS violation,
       (SELECT count(*) FROM app_users u WHERE u.id = i.id) AS stored_rows,
       incoming_rows, first_insert_seq
FROM (SELECT id, count(*) AS incoming_rows, min(insert_seq) AS first_insert_seq
      FROM user_inserts WHERE NOT {_OMITS_ID} GROUP BY id) i
WHERE id IS NULL OR incoming_rows > 1 OR id IN (SELECT id FROM app_users)
"""

USER_REPLICA = """
WITH last_touch AS (
    SELECT * FROM (SELECT unnest([old_id, new_id]) AS id, * FROM user_updates)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_seq DESC) = 1
)
SELECT id, id = new_id AS present, if(present, new_row.name, NULL) AS name,
       if(present, new_row.email, NULL) AS email, if(present, new_row.role, NULL) AS role,
       update_seq AS last_update_seq
FROM last_touch
UNION ALL
SELECT id, true, name, email, role, NULL FROM app_users ANTI JOIN last_touch USING (id)
"""

UPDATED_USERS = f"SELECT * EXCLUDE (present) FROM ({USER_REPLICA}) WHERE present"

LINKED_ACCOUNTS = """
WITH RECURSIVE emails AS (
    SELECT id AS user_id, email FROM app_users
    UNION ALL
    SELECT user_id, unnest([old_value, new_value]) FROM users_audit
    WHERE field_changed = 'email' AND user_id IS NOT NULL
),
addresses AS (
    SELECT DISTINCT user_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS address
    FROM emails WHERE contains(email, '@') AND address <> 'nobody@example.invalid'
),
links AS (
    SELECT DISTINCT a.user_id AS here, b.user_id AS there
    FROM addresses a JOIN addresses b ON a.address = b.address AND a.user_id <> b.user_id
),
reached AS (
    SELECT here AS user_id, here AS origin FROM links
    UNION
    SELECT there, origin FROM reached JOIN links ON here = user_id WHERE origin < there
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id
"""

ID_LINEAGE = """
WITH RECURSIVE moves AS (
    SELECT DISTINCT update_seq, old_id, new_id FROM user_updates WHERE old_id <> new_id
),
linked AS (
    SELECT *, (SELECT min(n.update_seq) FROM moves n
               WHERE n.old_id = m.new_id AND n.update_seq > m.update_seq) AS successor
    FROM moves m
),
walk AS (
    SELECT update_seq, old_id, new_id, new_id AS final_id, 1::BIGINT AS hops, successor FROM linked
    UNION ALL
    SELECT w.update_seq, w.old_id, w.new_id, n.new_id, hops + 1, n.successor
    FROM walk w JOIN linked n ON n.update_seq = w.successor
)
SELECT * EXCLUDE (successor) FROM walk WHERE successor IS NULL
"""
