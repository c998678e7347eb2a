"""Helpers shared by the tests."""

import math
import re
from collections import Counter
from collections.abc import Callable
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from eventkeep.schemas import DATASETS
from eventkeep.sources.tables import Table

at = datetime.fromisoformat

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return _sorted_rows(selected_df.toArrow())


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each dataset in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for dataset in DATASETS:
            path = Path(data_dir) / f"{dataset.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(dataset.name)
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _sorted_rows(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the SQL result, ignoring row order.

    Floats may differ by up to two ULPs.
    """
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def run_with_injected_failures(job: Callable[[], object]):
    """Retry ``job`` until it succeeds, injecting one failure before each of its commits.

    A commit that has a step is also followed by a failure, so that the step is replayed.
    """
    attempts = Counter()
    original_commit = Table._commit

    def commit_with_failures(table, schema, added, replaced, step):
        # Strip timestamps from step names so that retries of the same commit share a key.
        commit_key = table.path, step and step._replace(
            name=re.sub(r"\d{19}", "", step.name)
        )
        attempts[commit_key] += 1
        if attempts[commit_key] == 1:
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
        original_commit(table, schema, added, replaced, step)
        if step is not None:
            raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    with mock.patch.object(Table, "_commit", commit_with_failures):
        while True:
            try:
                result = job()
            except Exception as error:
                if _INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
            else:
                assert attempts, "the job never committed"
                return result


def count_replaced_files(table: Table, job: Callable[[], object]) -> int:
    """Run ``job`` with injected failures and count the table files it rewrites or removes."""
    original_files = set(table.files())
    run_with_injected_failures(job)
    return len(original_files - set(table.files()))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> tuple:
    return (
        value is not None,
        repr(value) if isinstance(value, (list, dict)) else value,
    )


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return abs(value - wanted) <= 2 * math.ulp(wanted)
    return value == wanted
