import pytest

from eventkeep.operators.audit import AUDIT_COLUMNS, AUDITED_FIELDS
from eventkeep.plans.users import insert_users, update_users, update_users_audited
from eventkeep.queries.workspace import read
from eventkeep.schemas import APP_USERS, USER_INSERTS, USER_UPDATES
from eventkeep.sources.tables import ReusedLabelError
from tests.support import (
    at,
    count_replaced_files,
    collect_rows,
    run_with_injected_failures,
)

NOW = at("2024-08-01 03:00")
EARLIER = at("2020-01-01")


def test_insert_is_idempotent_and_handles_ids_defaults_and_rejects(spark, table):
    snapshot = spark.createDataFrame([(5, "a", "", "", EARLIER)], APP_USERS.schema)
    users = table("users").append(snapshot)
    batch = [
        (1, 5, EARLIER, ["id", "updated_at"]),
        (2, 5, EARLIER, []),
        (3, None, EARLIER, None),
        (4, 20, None, None),
        (5, 20, None, None),
        (6, None, EARLIER, ["id"]),
    ]
    rows = [
        (seq, user_id, "b", "", "", ts, omitted_cols)
        for seq, user_id, ts, omitted_cols in batch
    ]
    inserts = spark.createDataFrame(rows, USER_INSERTS.schema)

    run_with_injected_failures(
        lambda: insert_users(inserts, users, table("rejects"), NOW, "monday")
    )
    insert_users(inserts, users, table("rejects"), NOW, "monday")
    with pytest.raises(ReusedLabelError):
        insert_users(inserts.union(inserts), users, table("rejects"), NOW, "monday")

    assert collect_rows(users.read(), "id", "updated_at", "insert_seq") == [
        (5, EARLIER, None),
        (20, None, 4),
        (21, NOW, 1),
        (22, EARLIER, 6),
    ]
    assert collect_rows(table("rejects").read(), "insert_seq", "reason") == [
        (2, "id_taken"),
        (3, "null_id"),
        (5, "id_repeated"),
    ]


def test_batch_merge_matches_sequential_updates(spark, awkward_dir, table):
    snapshot = read(spark, awkward_dir, APP_USERS)
    updates = read(spark, awkward_dir, USER_UPDATES)
    expected = {user.id: tuple(user)[1:] for user in snapshot.collect()}
    for update in sorted(set(updates.collect()), key=lambda update: update.update_seq):
        *_, updated_at = expected.pop(update.old_id, [None])
        expected[update.new_id] = (*update.new_row, updated_at)

    users = table("users").append(snapshot)
    for _ in range(2):
        run_with_injected_failures(lambda: update_users(updates, users))
        actual = collect_rows(users.read(), "id", "name", "email", "role", "updated_at")
        assert actual == [(user_id, *expected[user_id]) for user_id in sorted(expected)]


def test_redelivered_update_does_not_restore_old_id(spark, table):
    row = ("a", "", "")
    users = table("users").append(
        spark.createDataFrame([(1, *row, EARLIER)], APP_USERS.schema)
    )
    same_id_update = (1, NOW, "app", 1, 1, row, row)
    id_change = (2, NOW, "app", 1, 2, row, row)
    update_users(spark.createDataFrame([same_id_update], USER_UPDATES.schema), users)
    assert collect_rows(users.read(), "id", "updated_at") == [(1, EARLIER)]
    for update in (id_change, same_id_update):
        update_users(spark.createDataFrame([update], USER_UPDATES.schema), users)
    assert collect_rows(users.read(), "id", "updated_at") == [(2, EARLIER)]


def test_update_rewrites_only_files_with_affected_users(spark, table, one_row_per_file):
    row = ("a", "", "")
    snapshot = spark.createDataFrame(
        [(n, *row, EARLIER) for n in range(6)], APP_USERS.schema
    )
    users = table("users").append(snapshot)
    update = spark.createDataFrame(
        [(1, NOW, "app", 1, 9, row, row)], USER_UPDATES.schema
    )
    assert count_replaced_files(users, lambda: update_users(update, users)) == 1
    assert collect_rows(users.read(), "id", "updated_at") == [
        (n, EARLIER) for n in (0, 2, 3, 4, 5, 9)
    ]


def test_updates_without_before_images_are_audited_once_despite_failures(
    spark, awkward_dir, table, tmp_path
):
    snapshot = read(spark, awkward_dir, APP_USERS)
    updates = read(spark, awkward_dir, USER_UPDATES).drop(
        "changed_at", "changed_by", "old_row"
    )
    rows_by_id = {user.id: tuple(user)[1:4] for user in snapshot.collect()}
    expected = []
    for _, old_id, new_id, new_row in sorted(set(updates.collect())):
        for field, old_value, new_value in zip(
            AUDITED_FIELDS, rows_by_id.pop(old_id, ()), new_row
        ):
            if old_value != new_value:
                expected.append(
                    (
                        len(expected) + 1,
                        old_id,
                        NOW,
                        "editor",
                        field,
                        old_value,
                        new_value,
                    )
                )
        rows_by_id[new_id] = new_row

    users = table("users").append(snapshot)
    audit_log = table("log")
    for _ in range(2):
        run_with_injected_failures(
            lambda: update_users_audited(
                updates, users, audit_log, str(tmp_path), NOW, "editor"
            )
        )
        assert collect_rows(audit_log.read(), *AUDIT_COLUMNS) == expected
