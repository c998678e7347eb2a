"""Declared schemas of the input datasets. Every time is a UTC wall-clock time without a zone."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Dataset:
    """An input dataset's name and its schema as a DDL string."""

    name: str
    schema: str


_USER_INFO = "struct<email: string, registration_date: timestamp_ntz>"
_USER_ROW = "struct<name: string, email: string, role: string>"
_USER = "id bigint, name string, email string, role string, updated_at timestamp_ntz"
_DOCUMENT = (
    "_id string, user_id bigint, event_type string, event_time timestamp_ntz, "
    f"user_info {_USER_INFO}, detail string"
)

# User activity events. event_time is the client timestamp; inserted_at is the ingestion time.
USER_EVENTS = Dataset(
    "user_events",
    "user_id bigint, event_type string, points_spent bigint, event_time timestamp_ntz, "
    "inserted_at timestamp_ntz",
)
# Outbox of application events to relay. sent_to_kafka = false means pending. No primary key.
LOGIN_OUTBOX = Dataset(
    "login_outbox",
    "username string, event_type string, event_time timestamp_ntz, sent_to_kafka boolean",
)
# Topic messages with their partition, offset and broker timestamp.
TOPIC_MESSAGES = Dataset(
    "topic_messages",
    "msg_partition bigint, msg_offset bigint, appended_at timestamp_ntz, payload binary",
)
# The live collection and its archive: one document per user event, keyed by _id.
USER_DOCS = Dataset("user_docs", f"{_DOCUMENT}, tags array<string>")
ARCHIVED_DOCS = Dataset("archived_docs", f"{_DOCUMENT}, note string")
# A JSON Lines export of user event documents, one row per line.
DOC_EXPORT_LINES = Dataset("doc_export_lines", "line_no bigint, line_text string")
# The users table, keyed by id.
APP_USERS = Dataset("app_users", _USER)
# The audit log: one row per changed field of a user, keyed by a serial id.
USERS_AUDIT = Dataset(
    "users_audit",
    "id bigint, user_id bigint, changed_at timestamp_ntz, changed_by string, "
    "field_changed string, old_value string, new_value string",
)
# The CDC feed of the users table. update_seq gives the commit order and identifies redeliveries.
USER_UPDATES = Dataset(
    "user_updates",
    "update_seq bigint, changed_at timestamp_ntz, changed_by string, old_id bigint, "
    f"new_id bigint, old_row {_USER_ROW}, new_row {_USER_ROW}",
)
# Pending user inserts. omitted lists the columns that take their default values.
USER_INSERTS = Dataset(
    "user_inserts", f"insert_seq bigint, {_USER}, omitted array<string>"
)
# A versioned bucket: one row per write, keyed by write_seq.
BUCKET_OBJECTS = Dataset(
    "bucket_objects",
    "write_seq bigint, object_key string, content binary, last_modified timestamp_ntz",
)
# Queued bucket requests. Put requests have a path and content; list uses object_key as its prefix.
OBJECT_REQUESTS = Dataset(
    "object_requests",
    "request_id bigint, operation string, object_key string, local_path string, "
    "content binary, requested_at timestamp_ntz",
)

DATASETS = (
    USER_EVENTS,
    LOGIN_OUTBOX,
    TOPIC_MESSAGES,
    USER_DOCS,
    ARCHIVED_DOCS,
    DOC_EXPORT_LINES,
    APP_USERS,
    USERS_AUDIT,
    USER_UPDATES,
    USER_INSERTS,
    BUCKET_OBJECTS,
    OBJECT_REQUESTS,
)
