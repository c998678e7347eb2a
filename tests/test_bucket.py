import hashlib

import pytest
from pyspark.errors import PythonException

from eventkeep.operators import objects
from eventkeep.plans import bucket as jobs
from eventkeep.schemas import BUCKET_OBJECTS, OBJECT_REQUESTS
from eventkeep.sources.files import write_files
from tests.support import (
    at,
    collect_column,
    count_replaced_files,
    get_physical_plan,
    collect_rows,
    run_with_injected_failures,
)

NOW = at("2024-01-02")


@pytest.fixture
def bucket(spark, tmp_path):
    rows = [
        (1, "logs/a", b"old", at("2023-01-01")),
        (2, "logs/a", b"new", at("2024-01-01 10:30")),
        (3, "../escape", b"", at("2023-01-01")),
        (4, "ahead", b"from a fast clock", at("2030-01-01")),
    ]
    bucket_table = jobs.bucket_table(spark, str(tmp_path / "bucket"))
    jobs.store_versions(
        spark.createDataFrame(rows, BUCKET_OBJECTS.schema), bucket_table
    )
    return bucket_table


@pytest.fixture
def puts(spark):
    invalid_files = [(None, b""), ("x/", b""), ("b", None)]
    files = [("x/ahead", b"1"), ("y/ahead", b"2"), *invalid_files, ("_c", b"")]
    rows = [
        (n, "put", None, path, content, NOW) for n, (path, content) in enumerate(files)
    ]
    return spark.createDataFrame(rows, OBJECT_REQUESTS.schema)


def test_upload_download_round_trip_preserves_bytes(spark, tmp_path):
    source = tmp_path / "50% of the source"
    target = tmp_path / "target"
    contents = {
        "a.txt": b"second",
        "empty": b"",
        "_u.txt": b"u",
        ".h": b"\xff",
        "ж +%.gz": b"raw",
    }
    source_files = {
        "x/a.txt": b"first",
        **{f"y/.z/{name}": data for name, data in contents.items()},
    }
    for path, data in source_files.items():
        (source / path).parent.mkdir(parents=True, exist_ok=True)
        (source / path).write_bytes(data)

    bucket = jobs.bucket_table(spark, str(tmp_path / "bucket"))
    result = jobs.upload_and_verify(str(source), bucket, str(target), NOW)

    assert collect_rows(result) == [
        (
            name,
            2 if name == "a.txt" else 1,
            len(data),
            hashlib.sha256(data).hexdigest(),
            True,
            True,
        )
        for name, data in sorted(contents.items())
    ]
    assert sorted(file.read_bytes() for file in target.iterdir()) == sorted(
        contents.values()
    )


def test_download_stays_in_target_directory_and_reports_missing_keys(
    spark, bucket, tmp_path
):
    requested_keys = [("logs/a",), ("logs/a",), ("../escape",), ("logs",), (None,)]
    target = tmp_path / "out" / "target"
    keys_df = spark.createDataFrame(requested_keys, "object_key string")
    results = collect_rows(jobs.download(bucket.read(), keys_df, str(target)))
    downloaded = [
        (key, found and (target / path).read_bytes()) for key, found, _, path in results
    ]
    assert downloaded == [("../escape", b""), ("logs", False), ("logs/a", b"new")]
    assert list(target.parent.iterdir()) == [target]


@pytest.mark.parametrize("path", ["../up", "/absolute"])
def test_write_files_rejects_paths_outside_target_directory(spark, tmp_path, path):
    files_df = spark.createDataFrame([(path, b"")], "path string, content binary")
    with pytest.raises(PythonException, match="lies outside"):
        write_files(files_df, str(tmp_path / "target"))


def test_puts_are_applied_exactly_once_despite_failures(bucket, puts, table):
    run_with_injected_failures(
        lambda: jobs.store_puts(puts, bucket, table("rejects"), NOW)
    )
    jobs.store_puts(puts, bucket, table("rejects"), NOW)
    versions = collect_rows(bucket.read(), "write_seq", "object_key", "content")
    assert versions[4:] == [(5, "ahead", b"1"), (6, "ahead", b"2"), (10, "_c", b"")]
    assert collect_column(table("rejects").read(), "reason") == [
        "no_content",
        "no_file_name",
        "no_path",
    ]


def test_sparse_request_ids_get_consecutive_sequence_numbers(bucket, puts, table):
    sparse_puts_df = puts.withColumn("request_id", puts.request_id * 2**60)
    jobs.store_puts(sparse_puts_df, bucket, table("rejects"), NOW)
    assert collect_column(bucket.read(), "write_seq") == [1, 2, 3, 4, 5, 6, 7]


def test_sync_is_idempotent_with_future_dated_version(bucket, puts):
    assert collect_column(jobs.sync_puts(puts, bucket, NOW), "action") == [
        "changed",
        "new",
    ]
    assert (
        collect_column(jobs.sync_puts(puts, bucket, NOW), "action") == ["unchanged"] * 2
    )
    assert bucket.read().count() == 6


def test_all_versions_of_a_key_expire_at_fourth_midnight(bucket):
    jobs.expire_objects(bucket, at("2024-01-04 23:59:59"), prefix="logs/")
    assert collect_column(bucket.read(), "write_seq") == [1, 2, 3, 4]
    run_with_injected_failures(
        lambda: jobs.expire_objects(bucket, at("2024-01-05"), prefix="logs/")
    )
    assert collect_column(objects.list_keys(bucket.read()), "object_key") == [
        "../escape",
        "ahead",
    ]


def test_bucket_reports_prune_content_column(bucket):
    for build_report in (
        objects.catalog_entries,
        objects.storage_by_day,
        objects.duplicate_content,
    ):
        assert "content#" not in get_physical_plan(build_report(bucket.read()))


def test_expiry_rewrites_only_partitions_with_expired_keys(bucket):
    assert len(bucket.files()) == 3
    assert count_replaced_files(bucket, lambda: jobs.expire_objects(bucket, NOW)) == 1
    assert collect_column(bucket.read(), "write_seq") == [1, 2, 4]


def test_content_lookup_prunes_files_and_pushes_down_key_filter(
    spark, bucket, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    requested_df = spark.createDataFrame(
        [("logs/a", 2)], "object_key string, write_seq bigint"
    )
    contents_df = jobs.with_contents(requested_df, bucket)
    assert len(
        contents_df.inputFiles()
    ) == 1 and "hashpartitioning" not in get_physical_plan(contents_df)
    assert "GreaterThanOrEqual(object_key,logs/a)" in get_physical_plan(contents_df)
    assert collect_column(contents_df, "content") == [b"new"]


def test_download_to_paths_writes_only_valid_requested_paths(spark, bucket, tmp_path):
    target = tmp_path / "target"
    target.mkdir()
    (target / "Report.pdf").write_text("stale")
    requests = [
        ("../escape", "Report.pdf", "written"),
        ("ahead", "../up", "refused"),
        ("ahead", "a//b", "refused"),
        ("ahead", "twice", "refused"),
        ("ahead", "я" * 128, "refused"),
        ("logs", "Report.pdf", "missing"),
        ("logs/a", "50% Done/Ж.txt", "written"),
        ("logs/a", "twice", "refused"),
    ]
    requests_df = spark.createDataFrame(
        [row[:2] for row in requests], ["object_key", "target_path"]
    )
    assert (
        collect_rows(
            jobs.download_to_paths(bucket, requests_df, str(target)).drop("write_seq")
        )
        == requests
    )
    files = {
        str(path.relative_to(target)): path.read_bytes()
        for path in target.rglob("*")
        if path.is_file()
    }
    assert files == {"Report.pdf": b"", "50% Done/Ж.txt": b"new"}


def test_rollback_appends_restored_version_exactly_once(bucket):
    def roll_back():
        return jobs.roll_back(bucket, at("2023-01-01"), NOW)

    assert collect_rows(run_with_injected_failures(roll_back)) == [
        ("../escape", "unchanged", 3),
        ("ahead", "newer", None),
        ("logs/a", "restored", 1),
    ]
    assert "restored" not in collect_column(roll_back(), "action")
    versions = collect_rows(bucket.read(), "write_seq", "object_key", "content")
    assert versions[4:] == [(5, "logs/a", b"old")]
