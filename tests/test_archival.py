import json
from datetime import timedelta
from functools import partial
from unittest import mock

import pytest

from eventkeep.operators.archival import ArchivalRule, paginate_document_ids
from eventkeep.operators.documents import flatten_documents
from eventkeep.plans import archival
from eventkeep.queries.archival import doc_import_all_fields
from eventkeep.queries.workspace import read
from eventkeep.schemas import ARCHIVED_DOCS, DOC_EXPORT_LINES, USER_DOCS
from eventkeep.sources.exports import ReportFolder
from tests.support import (
    at,
    collect_column,
    count_replaced_files,
    collect_rows,
    run_with_injected_failures,
)

# The cutoffs are January 31 and February 16, at midnight.
RULE = ArchivalRule(at("2024-03-01"))
REPORT = {"date": "2024-03-01", "archived_users_count": 4}
MOVED = ["d1", "d2", "d3", "d6", "d7", "d9"]
STAYING = ["d4", "d5", "d8"]


def make_document(doc_id, user_id, event_time, registered_at, tags_or_note=None):
    user_info = (None, registered_at and at(registered_at))
    return (
        doc_id,
        user_id,
        "view",
        event_time and at(event_time),
        user_info,
        None,
        tags_or_note,
    )


@pytest.fixture
def live(spark, table):
    rows = [
        make_document("d1", 1, "2024-02-01", "2024-01-01", ["tag"]),
        make_document("d2", 1, "2024-02-10", "2024-01-01"),
        make_document("d3", 2, "2024-02-16", "2024-01-31"),
        make_document("d4", 3, "2024-02-16 00:00:01", "2024-01-01"),
        make_document("d5", 4, "2024-02-02", "2024-01-31 00:00:01"),
        make_document("d6", 5, "2024-02-01", "2024-01-01"),
        make_document("d7", 5, "2024-02-29", None),
        make_document("d8", 6, None, "2024-01-01"),
        make_document("d9", None, "2024-02-01", "2024-01-01"),
    ]
    return table("live").append(spark.createDataFrame(rows, USER_DOCS.schema))


@pytest.fixture
def archive(spark, table):
    rows = [
        make_document("d0", 3, "2023-01-01", None, "old"),
        make_document("d1", 1, "2023-01-01", None, "keep"),
    ]
    return table("archive").append(spark.createDataFrame(rows, ARCHIVED_DOCS.schema))


@pytest.fixture
def reports(spark, tmp_path):
    return ReportFolder(spark, str(tmp_path / "reports"))


@pytest.fixture
def report_file(tmp_path):
    return tmp_path / "reports" / "archive_report_users_2024-03-01.json"


def test_archival_moves_documents_and_publishes_report_despite_failures(
    live, archive, reports, report_file
):
    def run_archival():
        ids = collect_column(live.read(), "_id") + collect_column(archive.read(), "_id")
        assert set(ids) == {"d0", *MOVED, *STAYING}
        return archival.archive_inactive_users(live, archive, reports, RULE)

    run_with_injected_failures(run_archival)
    assert collect_column(live.read(), "_id") == STAYING
    archived_rows = collect_rows(archive.read(), "_id", "event_time", "tags", "note")
    assert [row[0] for row in archived_rows] == ["d0", *MOVED]
    assert archived_rows[1] == ("d1", at("2024-02-01"), ["tag"], "keep")
    assert run_archival().isEmpty()
    assert json.loads(report_file.read_text()) == REPORT


def test_retry_publishes_report_after_publish_failure(
    live, archive, reports, report_file
):
    with mock.patch.object(reports, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        archival.archive_inactive_users(live, archive, reports, RULE)
    assert not report_file.exists()
    archival.archive_inactive_users(live, archive, reports, RULE)
    assert json.loads(report_file.read_text()) == REPORT


def test_concurrently_inserted_document_is_not_deleted(spark, live, archive, reports):
    new_doc_df = spark.createDataFrame(
        [make_document("new", 1, "2024-03-01", None)], USER_DOCS.schema
    )
    with mock.patch.object(
        reports, "stage", side_effect=lambda *_: live.append(new_doc_df)
    ):
        archived_df = archival.archive_inactive_users(live, archive, reports, RULE)
    assert collect_column(archived_df, "_id") == MOVED
    assert collect_column(live.read(), "_id") == [*STAYING, "new"]


def test_skips_report_when_no_users_are_inactive(live, table, reports):
    archival.archive_inactive_users(
        live, table("new"), reports, ArchivalRule(at("2024-01-01"))
    )
    assert reports.names() == [] and live.read().count() == 9


def test_new_ids_are_appended_without_rewriting_the_archive(live, archive):
    original_files = set(archive.files())
    archival.upsert_documents(archive, live.read().where("_id > 'd1'"))
    assert original_files < set(archive.files()) and archive.read().count() == 10


def test_restore_creates_no_duplicates_despite_failures(live, archive):
    run_with_injected_failures(
        lambda: archival.restore_returning_users(live, archive, RULE)
    )
    assert collect_column(live.read(), "_id") == [f"d{n}" for n in range(10)]
    assert collect_column(archive.read(), "_id") == ["d1"]
    assert archival.restore_returning_users(live, archive, RULE).isEmpty()


def test_archival_after_restore_preserves_notes(live, archive, reports):
    archival.restore_returning_users(live, archive, RULE)
    archival.archive_inactive_users(
        live, archive, reports, ArchivalRule(at("2024-04-01"))
    )
    with_notes_df = archive.read().where("note IS NOT NULL")
    assert collect_rows(with_notes_df, "_id", "note") == [("d0", "old"), ("d1", "keep")]


def test_report_is_not_published_when_delete_fails(live, archive, reports):
    with mock.patch.object(live, "replace", side_effect=OSError), pytest.raises(
        OSError
    ):
        archival.archive_inactive_users(live, archive, reports, RULE)
    archival.archive_inactive_users(
        live, archive, reports, ArchivalRule(at("2024-03-02"))
    )
    assert collect_rows(reports.read(archival.REPORT_SCHEMA)) == [("2024-03-02", 6)]


def test_changes_rewrite_only_affected_files(one_row_per_file, live, archive, reports):
    single_doc_df = live.read().where("_id = 'd4'")
    assert len(live.files()) == 9
    assert (
        count_replaced_files(
            live, lambda: archival.upsert_documents(live, single_doc_df)
        )
        == 1
    )
    assert (
        count_replaced_files(
            live, lambda: archival.delete_documents(live, single_doc_df)
        )
        == 1
    )
    run_archival = partial(
        archival.archive_inactive_users, live, archive, reports, RULE
    )
    assert count_replaced_files(live, run_archival) == len(MOVED)


def test_backfill_matches_daily_runs(spark, awkward_dir, table, tmp_path):
    def create_stores(name):
        return (
            table(f"{name}_live").append(read(spark, awkward_dir, USER_DOCS)),
            table(f"{name}_archive").append(read(spark, awkward_dir, ARCHIVED_DOCS)),
            ReportFolder(spark, str(tmp_path / name)),
        )

    def collect_contents(live, archive, reports):
        reports_df = reports.read(archival.REPORT_SCHEMA)
        return (
            collect_rows(live.read()),
            collect_rows(archive.read()),
            collect_rows(reports_df),
        )

    first_run = at("2024-07-14 03:00")
    backfill_stores = create_stores("at_once")
    daily_stores = create_stores("daily")
    run_with_injected_failures(
        lambda: archival.backfill_archival(
            *backfill_stores, ArchivalRule(first_run), runs=3
        )
    )
    for day in range(3):
        archival.archive_inactive_users(
            *daily_stores, ArchivalRule(first_run + timedelta(days=day))
        )
    assert len(daily_stores[2].names()) > 1
    assert collect_contents(*backfill_stores) == collect_contents(*daily_stores)


def test_id_pages_are_bounded_and_complete(live):
    pages_df = paginate_document_ids(
        live.read().where("user_id = 1 OR user_id IS NULL"), page_size=1
    )
    assert collect_rows(pages_df) == [(None, 1, ["d9"]), (1, 1, ["d1"]), (1, 2, ["d2"])]


def test_upsert_export_applies_present_fields_in_line_order(spark, live, table):
    # The last line is intentionally truncated.
    json_lines = [
        '{"_id": {"$oid": "d1"}, "detail": "first", "event_type": null}',
        '{"_id": {"$oid": "d1"}, "detail": "a", "detail": "last", "user_id": "5"}',
        '{"_id": {"$oid": "new"}, "tags": ["x", 1]}',
        '{"_id": {"$oid": "d1"}, "detail": "cut',
    ]
    lines_df = spark.createDataFrame(
        list(enumerate(json_lines)), DOC_EXPORT_LINES.schema
    )
    for _ in range(2):
        archival.upsert_export(lines_df, live, table("rejects"))
        upserted_df = live.read().where("_id IN ('d1', 'new')")
        assert collect_rows(
            upserted_df, "_id", "user_id", "event_type", "event_time", "detail", "tags"
        ) == [
            ("d1", None, None, at("2024-02-01"), "last", ["tag"]),
            ("new", None, None, None, None, ["x", None]),
        ]
        assert collect_rows(table("rejects").read()) == [
            (3, json_lines[3], "malformed")
        ]


def test_reloading_export_does_not_duplicate_rejected_null_line(spark, table):
    lines_df = spark.createDataFrame([(1, None), (2, "")], DOC_EXPORT_LINES.schema)
    for _ in range(2):
        archival.load_export(lines_df, table("documents"), table("rejects"))
    assert collect_column(table("rejects").read(), "line_no") == [1, 2]


def test_export_line_numbers_are_sequential_across_file_splits(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    for filename, line_numbers in (
        ("a.jsonl", range(1, 101)),
        ("b.jsonl", range(101, 301)),
    ):
        (tmp_path / filename).write_text(
            "".join(f"{line_no}\n" for line_no in line_numbers)
        )
    lines_df = archival.read_export_files(spark, str(tmp_path))
    assert collect_rows(lines_df) == [
        (line_no, str(line_no)) for line_no in range(1, 301)
    ]


def reference_leaf_fields(json_lines: list[str]) -> list[tuple]:
    docs_by_id = {}
    for line in json_lines:
        try:
            fields = json.loads(line, parse_constant=int)
            if isinstance(fields["_id"]["$oid"], str):
                docs_by_id.setdefault(fields["_id"]["$oid"], {}).update(fields)
        except (ValueError, TypeError, KeyError):
            pass

    def iter_leaves(path, value):
        if value and isinstance(value, (dict, list)):
            for key, child in (
                value.items() if isinstance(value, dict) else enumerate(value)
            ):
                yield from iter_leaves(
                    f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}", child
                )
        elif isinstance(value, bool):
            yield path, "boolean", json.dumps(value), None
        elif isinstance(value, (int, float)):
            yield path, "number", None, float(value)
        else:
            json_type = {str: "string", dict: "object", list: "array"}.get(
                type(value), "null"
            )
            yield path, json_type, value if json_type == "string" else None, None

    return sorted(
        (doc_id, *leaf)
        for doc_id, fields in docs_by_id.items()
        for leaf in iter_leaves("", fields)
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_variant_import_preserves_all_values(spark, request, data):
    data_dir = request.getfixturevalue(data)
    json_lines = [
        line for _, line in collect_rows(read(spark, data_dir, DOC_EXPORT_LINES))
    ]
    assert collect_rows(
        doc_import_all_fields(spark, data_dir)
    ) == reference_leaf_fields(json_lines)


def test_incremental_variant_import_with_replay_matches_single_import(spark, table):
    # The second and last lines are intentionally invalid.
    json_lines = [
        '{"_id": {"$oid": "a"}, "a/b~": [1.5, [], {"x": null}], "K": true, "k": {"o": 1}, "": {}}',
        "[]",
        '{"_id": {"$oid": "a"}, "k": {"new": "2"}, "K": null, "big": 12345678901234567890123}',
        "{",
    ]
    lines_df = spark.createDataFrame(
        list(enumerate(json_lines)), DOC_EXPORT_LINES.schema
    )
    for batch_filter in ("line_no < 2", "line_no >= 2", "line_no >= 2"):
        archival.upsert_variant_export(
            lines_df.where(batch_filter), table("whole"), table("rejects")
        )
    assert collect_rows(
        flatten_documents(table("whole").read())
    ) == reference_leaf_fields(json_lines)
    assert collect_column(table("rejects").read(), "line_no") == [1, 3]
