"""Compare each query that can be expressed in SQL with its reference SQL, run in DuckDB.

Sketch counts are exact at these data sizes. Their error on large groups is tested in test_estimates.
"""

import re

import pytest

from eventkeep.queries import (
    activity,
    activity_sql,
    archival,
    archival_sql,
    audit,
    audit_sql,
    consumers,
    consumers_sql,
    event_store,
    event_store_sql,
    objects,
    objects_sql,
    relay,
    relay_sql,
    retention,
    retention_sql,
    users,
    users_sql,
)
from tests.support import assert_matches_sql, get_physical_plan

SQL_BY_QUERY = {
    event_store.daily_metrics: event_store_sql.DAILY_METRICS,
    event_store.daily_metrics_exact: event_store_sql.DAILY_METRICS,
    event_store.period_metrics: event_store_sql.PERIOD_METRICS,
    event_store.rolling_active_users: event_store_sql.ROLLING_ACTIVE_USERS,
    event_store.event_ingest_rollup: event_store_sql.INGESTED_METRICS,
    event_store.rollup_incremental: event_store_sql.DAILY_METRICS,
    event_store.event_store_nightly: event_store_sql.NIGHTLY_REPORT,
    event_store.rollup_compact: event_store_sql.COMPACTED_METRICS,
    event_store.rollup_backfill: event_store_sql.BACKFILLED_METRICS,
    event_store.ttl_raw_events: event_store_sql.UNEXPIRED_EVENTS,
    event_store.ttl_rollup: event_store_sql.UNEXPIRED_METRICS,
    event_store.sorted_table_write: event_store_sql.DAY_EXTENTS,
    event_store.typed_table_scan: event_store_sql.ALL_EVENTS,
    event_store.event_dates: event_store_sql.EVENT_DATES,
    event_store.event_lifetimes: event_store_sql.EVENT_EXPIRY_TIMES,
    event_store.partial_unique_users: event_store_sql.PARTIAL_UNIQUE_USERS,
    event_store.partial_spend: event_store_sql.PARTIAL_SPEND,
    event_store.partial_actions: event_store_sql.PARTIAL_ACTIONS,
    event_store.merged_unique_users: event_store_sql.MERGED_UNIQUE_USERS,
    event_store.merged_spend: event_store_sql.MERGED_SPEND,
    event_store.merged_actions: event_store_sql.MERGED_ACTIONS,
    retention.retention_7d: retention_sql.SEVEN_DAY_RETENTION,
    retention.stream_retention_7d: retention_sql.SEVEN_DAY_RETENTION,
    retention.retention_7d_approx: retention_sql.COHORT_RETENTION,
    retention.retention_first_seen_cohorts: retention_sql.WEEKLY_COHORTS,
    retention.retention_by_type_and_horizon: retention_sql.RETENTION_BY_TYPE,
    retention.user_lifecycle_daily: retention_sql.DAILY_LIFECYCLE,
    retention.active_user_days: retention_sql.ACTIVE_USER_DAYS,
    retention.cohort_sizes: retention_sql.COHORT_SIZES,
    retention.cohort_returns: retention_sql.COHORT_RETURNS,
    retention.return_visits: retention_sql.RETURN_VISITS,
    retention.returning_users: retention_sql.RETURNING_USERS,
    activity.metrics_trend: activity_sql.METRICS_TREND,
    activity.late_event_impact: activity_sql.LATE_EVENT_IMPACT,
    activity.top_spenders: activity_sql.TOP_SPENDERS,
    activity.heavy_users: activity_sql.HEAVY_USERS,
    activity.user_sessions: activity_sql.SESSIONS,
    activity.registration_funnel: activity_sql.REGISTRATION_FUNNEL,
    activity.ordered_daily_totals: activity_sql.DAILY_TOTALS,
    activity.same_day_spend_percent: activity_sql.SAME_DAY_SPEND_PERCENT,
    relay.outbox_publish: relay_sql.PUBLISHED_MESSAGES,
    relay.login_relay: relay_sql.RELAYED_LOGINS,
    relay.outbox_publish_resume: relay_sql.RESENT_EVENTS,
    relay.outbox_mark_sent: relay_sql.MARKED_OUTBOX,
    relay.login_typed_load: relay_sql.VALID_LOGINS,
    relay.outbox_backlog: relay_sql.OUTBOX_BACKLOG,
    relay.relay_reconciliation: relay_sql.RECONCILIATION,
    relay.relay_resend_lost: relay_sql.LOST_EVENTS,
    relay.topic_offset_gaps: relay_sql.OFFSET_GAPS,
    relay.outbox_pending: relay_sql.PENDING_ROWS,
    relay.outbox_epoch_seconds: relay_sql.OUTBOX_EPOCH_SECONDS,
    relay.outbox_messages: relay_sql.OUTBOX_MESSAGES,
    relay.topic_publish: relay_sql.OUTBOX_MESSAGES,
    consumers.topic_to_table: consumers_sql.LANDED_LOGINS,
    consumers.stream_error_isolation: consumers_sql.REJECTED_MESSAGES,
    consumers.stream_dedup: consumers_sql.DISTINCT_LOGINS,
    consumers.stream_login_metrics: consumers_sql.HOURLY_LOGIN_METRICS,
    consumers.stream_resume: consumers_sql.MESSAGES_PER_RUN,
    consumers.topic_subscribe: consumers_sql.ALL_MESSAGES,
    consumers.stream_append_sink: consumers_sql.LANDED_LOGINS,
    consumers.decoded_messages: consumers_sql.DECODED_MESSAGES,
    consumers.message_times: consumers_sql.MESSAGE_TIMES,
    consumers.message_logins: consumers_sql.LANDED_LOGINS,
    archival.archive_inactive_users: archival_sql.COLLECTIONS_AFTER_ARCHIVAL,
    archival.archive_resume: archival_sql.SIZES_AFTER_ARCHIVAL,
    archival.archive_daily_catch_up: archival_sql.DAILY_BACKFILL,
    archival.archive_restore_returning: archival_sql.RESTORED_DOCUMENTS,
    archival.archive_upsert: archival_sql.UPSERTED_ARCHIVE,
    archival.archive_candidates: archival_sql.ARCHIVAL_CANDIDATES,
    archival.archive_policy_preview: archival_sql.POLICY_PREVIEW,
    archival.archive_overlap_check: archival_sql.OVERLAP,
    archival.stream_idle_users: archival_sql.USER_ACTIVITY,
    archival.document_scan: archival_sql.SCANNED_LINES,
    archival.doc_export_upsert: archival_sql.PATCHED_ARCHIVE,
    archival.doc_schema_profile: archival_sql.SCHEMA_PROFILE,
    archival.document_user_info: archival_sql.DOCUMENT_USER_INFO,
    archival.established_documents: archival_sql.ESTABLISHED_DOCUMENTS,
    archival.last_event_per_user: archival_sql.LAST_EVENT_PER_USER,
    archival.doc_ids_per_user: archival_sql.DOCUMENT_ID_PAGES,
    archival.inactive_users: archival_sql.INACTIVE_USERS,
    archival.inactive_user_count: archival_sql.INACTIVE_USER_COUNT,
    archival.documents_to_move: archival_sql.DOCUMENTS_TO_ARCHIVE,
    archival.documents_left: archival_sql.REMAINING_DOCUMENTS,
    archival.written_report: archival_sql.WRITTEN_REPORT,
    audit.audit_trail: audit_sql.EXTENDED_LOG,
    audit.audit_daily_export: audit_sql.DAILY_EXPORT,
    audit.audit_log_and_export: audit_sql.EXPORT_OF_EXTENDED_LOG,
    audit.audit_export_backfill: audit_sql.BACKFILLED_EXPORTS,
    audit.full_csv_export: audit_sql.FULL_LOG,
    audit.users_as_of: audit_sql.USERS_AS_OF_APRIL,
    audit.user_version_history: audit_sql.USER_VERSIONS,
    audit.metrics_by_role_at_event: audit_sql.METRICS_BY_ROLE,
    audit.audit_chain_check: audit_sql.BROKEN_CHAINS,
    audit.audit_reverted_changes: audit_sql.REVERTED_CHANGES,
    audit.role_transitions: audit_sql.ROLE_TRANSITIONS,
    audit.audit_actor_activity: audit_sql.ACTOR_ACTIVITY,
    audit.pending_field_changes: audit_sql.FIELD_CHANGES,
    audit.changed_field_flags: audit_sql.CHANGED_FIELD_FLAGS,
    audit.audit_previous_day: audit_sql.LAST_LOGGED_DAY,
    audit.export_names: audit_sql.EXPORT_NAMES,
    users.user_bulk_insert: users_sql.USERS_AFTER_INSERT,
    users.primary_key_check: users_sql.PRIMARY_KEY_CONFLICTS,
    users.users_apply_updates: users_sql.UPDATED_USERS,
    users.stream_users_replica: users_sql.USER_REPLICA,
    users.linked_accounts: users_sql.LINKED_ACCOUNTS,
    users.user_id_lineage: users_sql.ID_LINEAGE,
    users.import_with_new_ids: users_sql.USERS_AFTER_IMPORT,
    users.insert_timestamps: users_sql.INSERT_TIMESTAMPS,
    objects.object_ingest: objects_sql.INGESTED_VERSIONS,
    objects.object_sync: objects_sql.SYNC_ACTIONS,
    objects.object_fetch: objects_sql.FETCHED_CONTENTS,
    objects.object_rollback: objects_sql.ROLLED_BACK_KEYS,
    objects.object_expiry: objects_sql.LIVE_KEYS,
    objects.object_version_pruning: objects_sql.UNPRUNED_VERSIONS,
    objects.stream_object_catalog: objects_sql.CATALOG,
    objects.object_list_prefix: objects_sql.PREFIX_LISTINGS,
    objects.object_exists: objects_sql.EXISTENCE_CHECKS,
    objects.object_versions: objects_sql.VERSION_HISTORY,
    objects.object_read_as_of: objects_sql.READS_AS_OF,
    objects.object_storage_by_day: objects_sql.STORAGE_BY_DAY,
    objects.object_duplicate_content: objects_sql.DUPLICATE_CONTENT,
    objects.put_keys: objects_sql.PUT_KEYS,
}


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    result = query(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    assert_matches_sql(result, SQL_BY_QUERY[query], data_dir)
