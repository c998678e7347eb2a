import csv
import random
from datetime import date, timedelta

import pytest

from eventkeep.operators.audit import (
    AUDIT_COLUMNS,
    extract_field_changes,
    fill_audit_defaults,
)
from eventkeep.plans import audit
from eventkeep.plans.constraints import PrimaryKeyError, append_unique, get_last_serial
from eventkeep.schemas import USER_UPDATES, USERS_AUDIT
from tests.support import at, collect_column, collect_rows, run_with_injected_failures

DAY = at("2024-01-15")
RUN_TIME = at("2024-01-16 03:00")
EXPORT = "user_audit_export_2024-01-16.csv"


@pytest.fixture
def updates(spark):
    rows = [
        (
            5,
            DAY,
            "app",
            1,
            2,
            ("A", "a@example.com", "user"),
            ("B", "b@example.com", "admin"),
        ),
        (6, DAY, "app", 2, 3, ("A", None, "user"), ("A", None, "user")),
        (7, DAY, "app", 3, 3, ("A", None, "user"), ("A", "", None)),
    ]
    return spark.createDataFrame(rows[::-1] + rows, USER_UPDATES.schema)


def read_export_records(export_dir):
    """Read an export's records with Python's CSV reader, checking each part file's header."""
    records = []
    for part_file in sorted(export_dir.glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert tuple(header) == AUDIT_COLUMNS
        records += rows
    return records


def test_daily_audit_logs_and_exports_exactly_once_despite_failures(
    updates, table, tmp_path
):
    def run_audit():
        return audit.run_audit_day(updates, table("log"), str(tmp_path), RUN_TIME)

    assert run_with_injected_failures(run_audit) == run_audit() == EXPORT
    assert collect_rows(
        table("log").read(), "id", "user_id", "field_changed", "new_value"
    ) == [
        (1, 1, "name", "B"),
        (2, 1, "email", "b@example.com"),
        (3, 1, "role", "admin"),
        (4, 3, "email", ""),
        (5, 3, "role", None),
    ]
    (part_file,) = (tmp_path / EXPORT).glob("part-*.csv")
    assert part_file.read_text().splitlines()[4:] == [
        '4,3,2024-01-15 00:00:00.000000,app,email,,""',
        "5,3,2024-01-15 00:00:00.000000,app,role,user,",
    ]


def test_only_selected_fields_are_audited(updates):
    assert collect_column(
        extract_field_changes(updates, ["name"]), "field_changed"
    ) == ["name"]


def test_audit_defaults_fill_missing_columns_and_preserve_existing_values(
    spark, updates
):
    assert collect_rows(fill_audit_defaults(updates, RUN_TIME, "job")) == collect_rows(
        updates
    )
    filled_df = fill_audit_defaults(updates.drop("changed_at", "changed_by"), RUN_TIME)
    audit_values = set(collect_rows(filled_df, "changed_at", "changed_by"))
    assert audit_values == {(RUN_TIME, spark.sparkContext.sparkUser())}


@pytest.mark.parametrize("ids", [[None], [3, 3], [3, 2]])
def test_append_unique_rejects_null_duplicate_or_existing_ids(spark, table, ids):
    log_table = table("log").append(spark.range(3))
    with pytest.raises(PrimaryKeyError):
        append_unique(log_table, spark.createDataFrame([(n,) for n in ids], "id long"))
    assert collect_column(log_table.read(), "id") == [0, 1, 2]


def test_last_serial_is_max_id_across_all_writes(spark, table):
    log_table = table("log")
    assert get_last_serial(log_table, "id") == 0
    for start, end in ((50, 51), (3, 9), (0, 0)):
        assert get_last_serial(log_table.append(spark.range(start, end)), "id") == 50


def test_multi_file_export_is_ordered_and_round_trips_special_characters(
    spark, tmp_path, many_partitions
):
    rng = random.Random(4)

    def generate_text():
        return "".join(rng.choices(' ",\\\r\n\t#\0é🙂N', k=rng.randrange(6)))

    rows = [
        (
            n,
            1,
            DAY + timedelta(microseconds=rng.randrange(500)),
            generate_text(),
            None,
            generate_text(),
            generate_text(),
        )
        for n in range(3000)
    ]
    log_df = spark.createDataFrame(rows, USERS_AUDIT.schema)
    audit.export_previous_day(log_df, str(tmp_path), RUN_TIME)

    assert (
        collect_rows(
            audit.read_audit_exports(spark, str(tmp_path), [EXPORT]), *AUDIT_COLUMNS
        )
        == rows
    )
    assert len(list((tmp_path / EXPORT).glob("part-*.csv"))) > 1
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[0]))
    exported_rows = [
        (int(record[0]), *record[5:])
        for record in read_export_records(tmp_path / EXPORT)
    ]
    assert exported_rows == [(row[0], *row[5:]) for row in sorted_rows]


def test_exports_split_at_midnight_and_are_overwritten_on_rerun(spark, tmp_path):
    timestamps = [
        DAY,
        DAY + timedelta(days=1, microseconds=-1),
        DAY + timedelta(days=1),
        None,
    ]
    rows = [
        (n, 1, changed_at, None, None, None, None)
        for n, changed_at in enumerate(timestamps)
    ]
    log_df = spark.createDataFrame(rows, USERS_AUDIT.schema)

    def export_and_read_ids(changes_df):
        export_names = audit.export_days(
            changes_df, str(tmp_path), date(2024, 1, 15), date(2024, 1, 17)
        )
        assert all(any((tmp_path / name).glob("part-*.csv")) for name in export_names)
        return [
            [record[0] for record in read_export_records(tmp_path / name)]
            for name in export_names
        ]

    assert export_and_read_ids(log_df) == [[], ["0", "1"], ["2"]]
    assert export_and_read_ids(log_df.where("id = 1")) == [[], ["1"], []]


def test_updates_without_audit_columns_are_exported_with_defaults(
    updates, table, tmp_path
):
    raw_updates_df = updates.drop("changed_at", "changed_by")
    audit.run_audit_day(raw_updates_df, table("log"), str(tmp_path), DAY)
    audit.run_audit_day(raw_updates_df, table("log"), str(tmp_path), RUN_TIME)
    records = read_export_records(tmp_path / EXPORT)
    assert len(records) == 5 and all(
        at(record[2]) == DAY and record[3] for record in records
    )


def test_rows_with_null_timestamps_are_exported_last(spark, tmp_path):
    rows = [(1, 1, None, "app", "name", "a", "b"), (2, 1, DAY, "app", "name", "b", "c")]
    export_name = audit.export_whole_log(
        spark.createDataFrame(rows, USERS_AUDIT.schema), str(tmp_path)
    )
    assert [record[0] for record in read_export_records(tmp_path / export_name)] == [
        "2",
        "1",
    ]
