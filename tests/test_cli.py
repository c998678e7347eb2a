"""End-to-end tests that run each CLI command as a scheduler would and compare with reference SQL."""

import pytest

from eventkeep import cli
from eventkeep.operators.audit import AUDIT_COLUMNS
from eventkeep.plans.audit import read_audit_exports
from eventkeep.queries import (
    archival_sql,
    audit_sql,
    consumers_sql,
    event_store_sql,
    objects_sql,
    relay_sql,
    retention_sql,
    users_sql,
)
from tests.support import assert_matches_sql, collect_rows, sql_rows

NOW = "--run-time 2024-08-01T03:00"


@pytest.fixture
def run(spark, awkward_dir, tmp_path, monkeypatch, capsys):
    """Run a CLI command, expanding ``@name`` to a dataset path and ``./name`` to a temp path."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def resolve_arg(arg: str) -> str:
        if arg.startswith("@"):
            return f"{awkward_dir}/{arg[1:]}.parquet"
        return str(tmp_path / arg) if arg.startswith("./") else arg

    def run_command(command: str) -> str:
        cli.main([resolve_arg(arg) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def check(spark, run, awkward_dir, tmp_path_factory):
    """Assert that the selected columns of a reporting command's output match a SQL query."""

    def assert_output_matches(command: str, sql: str, columns: str = "*") -> None:
        output = tmp_path_factory.mktemp("output") / "result"
        run(f"{command} --output {output}")
        result = spark.read.parquet(str(output)).select(*columns.split(", "))
        assert_matches_sql(result, f"SELECT {columns} FROM ({sql})", awkward_dir)

    return assert_output_matches


def test_event_commands(run, check):
    run("events-ingest @user_events ./raw ./rollup ./progress")
    check("events-retention ./raw", retention_sql.SEVEN_DAY_RETENTION)
    run(f"events-expire ./raw ./rollup {NOW}")
    check("events-metrics ./rollup", event_store_sql.UNEXPIRED_METRICS)
    run("table-compact ./raw")
    check("table-show ./raw", event_store_sql.UNEXPIRED_EVENTS, "user_id, event_time")
    assert "event_date=2024-04-01" in run("table-retired ./raw --grace-hours 0")


def test_validated_load_is_idempotent_and_needs_no_repair(run, check):
    for _ in range(2):
        run("events-load @user_events ./raw ./rollup ./unfit")
    assert "2024" not in run(f"events-repair ./raw ./rollup {NOW}")
    check("events-metrics ./rollup", event_store_sql.DAILY_METRICS)


def test_nightly_command(check):
    check(
        f"events-nightly @user_events ./raw ./rollup {NOW}",
        event_store_sql.NIGHTLY_REPORT,
    )


def test_relay_commands(run, check):
    run("relay-import @login_outbox ./outbox")
    run("relay-publish ./outbox ./topic ./unsendable")
    assert run("relay-publish ./outbox ./topic ./unsendable") == "sent 0 messages\n"
    run("relay-consume ./topic ./logins ./rejects ./progress --messages-per-batch 60")
    check("table-show ./logins", f"{relay_sql.VALID_LOGINS} AND NOT sent_to_kafka")
    run("relay-consume-distinct @topic_messages ./distinct ./rejects ./other_progress")
    check(
        "table-show ./distinct", consumers_sql.DISTINCT_LOGINS, "username, exact_time"
    )
    run(
        "relay-consume-distinct @topic_messages ./recent ./bad ./third --horizon-minutes 999999"
    )
    check("table-show ./recent", consumers_sql.DISTINCT_LOGINS, "username, exact_time")


def test_archival_commands(run, check, awkward_dir):
    run("table-import @user_docs ./live")
    expected_count = len(sql_rows(archival_sql.DOCUMENTS_TO_ARCHIVE, awkward_dir))
    assert (
        run(f"archive-users ./live ./archive ./reports {NOW}")
        == f"moved {expected_count} documents\n"
    )
    assert run(f"archive-restore ./live ./archive {NOW}").startswith("took 0 documents")
    assert "2024-08-01" in run(f"archive-catch-up ./live ./archive ./reports 1 {NOW}")
    check("table-show ./live", archival_sql.REMAINING_DOCUMENTS, "_id")


def test_document_import(run, table, tmp_path):
    (tmp_path / "export.jsonl").write_text('{"_id": {"$oid": "a"}, "user_id": 1}\n\n')
    run("documents-import ./export.jsonl ./docs ./rejects")
    assert collect_rows(table("docs").read(), "_id", "user_id") == [("a", 1)]
    run("documents-import-whole ./export.jsonl ./whole ./rejects")
    assert '{"_id":{"$oid":"a"},"user_id":1}' in run("table-show ./whole")
    assert collect_rows(table("rejects").read()) == [(2, "", "malformed")]


def test_user_and_audit_commands(spark, run, check, awkward_dir, tmp_path):
    run("table-import @app_users ./users")
    run("table-import @users_audit ./log")
    run("users-update @user_updates ./users ./log")
    run("audit-follow @user_updates ./log ./progress")
    check("table-show ./users", users_sql.UPDATED_USERS, "id, name")
    export_names = run("audit-export ./log ./exports --run-date 2024-08-01").split()
    assert run(f"audit-day @user_updates ./log ./exports {NOW}").split() == export_names
    exported_df = read_audit_exports(
        spark, str(tmp_path / "exports"), export_names
    ).select(*AUDIT_COLUMNS)
    assert_matches_sql(exported_df, audit_sql.EXPORT_OF_EXTENDED_LOG, awkward_dir)

    run("table-import @app_users ./edited")
    assert "2024-08-02" in run(
        f"users-edit @user_updates ./edited ./edits ./exports {NOW}"
    )
    check("table-show ./edited", users_sql.UPDATED_USERS, "id, name")

    run("table-import @app_users ./more_users")
    run(f"users-insert @user_inserts ./more_users ./rejects {NOW}")
    check("table-show ./more_users", users_sql.USERS_AFTER_INSERT)


def test_bucket_commands(spark, run, check, tmp_path):
    run("bucket-import @bucket_objects ./bucket")
    run(f"bucket-expire ./bucket {NOW}")
    run(f"bucket-prune ./bucket {NOW}")
    check("bucket-list ./bucket", objects_sql.LIVE_KEYS, "object_key")
    (tmp_path / "source").mkdir()
    (tmp_path / "source" / "note.txt").write_text("hello")
    run("bucket-upload ./source ./bucket")
    assert run("bucket-exists ./bucket note.txt") == "True\n"
    assert run("bucket-exists ./bucket note") == "False\n"
    run("bucket-download ./bucket ./target --prefix note")
    assert [file.read_text() for file in (tmp_path / "target").iterdir()] == ["hello"]
    requests_df = spark.sql("SELECT 'note.txt' AS object_key, 'My Note' AS target_path")
    requests_df.write.parquet(str(tmp_path / "requests"))
    run("bucket-download-to ./bucket ./requests ./chosen")
    assert (tmp_path / "chosen" / "My Note").read_text() == "hello"
    assert "newer" in run("bucket-roll-back ./bucket 2024-01-01T00:00 --prefix note")
    assert "true| true" in run("bucket-verify ./source ./new_bucket ./copies")


def test_predefined_query_commands(run, check, awkward_dir):
    assert "\nretention_7d: How many" in run("query-list")
    check(f"query retention_7d {awkward_dir}", retention_sql.SEVEN_DAY_RETENTION)
