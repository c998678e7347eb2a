"""Relational database access over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from eventkeep.schemas import Dataset
from eventkeep.sources.datasets import conform_to_schema

_SETTINGS_PREFIX = "spark.eventkeep.jdbc."
_HOUR_PARTS = ("YEAR", "MONTH", "DAY", "HOUR")


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as ``user`` and ``password``.

    Table and column names are interpolated into SQL unescaped and must come from trusted config.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str) -> Self:
        """Load connection properties from Spark settings such as ``spark.eventkeep.jdbc.user``."""
        settings = spark.conf.getAll.items()
        props = {
            key: value for key, value in settings if key.startswith(_SETTINGS_PREFIX)
        }
        return cls(
            spark,
            url,
            {key.removeprefix(_SETTINGS_PREFIX): props[key] for key in props},
        )

    def scan(
        self, table: str, dataset: Dataset, time_column: str, num_partitions: int = 8
    ) -> DataFrame:
        """Read a table in up to ``num_partitions`` ranges of ``time_column``, one connection each.

        Partitions have similar row counts and cover every row exactly once: the first and last are
        open-ended, and the first also includes nulls. Filters are pushed down to the database.
        """
        if num_partitions < 1:
            raise ValueError("a scan needs at least one slice")
        boundaries = (
            compute_partition_boundaries(
                self._hourly_counts(table, time_column), num_partitions
            )
            if num_partitions > 1
            else []
        )
        df = self._reader().jdbc(
            self.url,
            table,
            predicates=build_partition_predicates(time_column, boundaries),
        )
        return conform_to_schema(df, dataset)

    def insert(self, table: str, df: DataFrame, connections: int = 8) -> None:
        """Insert ``df`` in batches, using at most ``connections`` concurrent connections."""
        writer = df.write.options(
            numPartitions=connections, batchsize=10_000, **self.properties
        )
        writer.jdbc(self.url, table, mode="append")

    def execute(self, statement: str) -> int:
        """Execute a SQL statement in its own transaction and return the affected row count."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.update(self.properties)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            return connection.createStatement().executeLargeUpdate(statement)
        finally:
            connection.close()

    @contextmanager
    def staging_table(self, schema_query: str, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a temporary staging table with the columns of ``schema_query``.

        Spark cannot update rows over JDBC, but a statement run in the database can join this table.
        """
        name = f"staging_{uuid.uuid4().hex}"
        self.execute(f"CREATE TABLE {name} AS {schema_query} WITH NO DATA")
        try:
            self.insert(name, df)
            yield name
        finally:
            self.execute(f"DROP TABLE {name}")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(
            preferTimestampNTZ=True, fetchsize=10_000, **self.properties
        )

    def _hourly_counts(
        self, table: str, column: str
    ) -> list[tuple[datetime, datetime, int]]:
        """Return (min time, max time, row count) per non-empty hour, aggregated in the database."""
        # Derby does not support the standard EXTRACT function.
        is_derby = self.url.startswith("jdbc:derby:")
        hour_key = ", ".join(
            f"{part}({column})" if is_derby else f"EXTRACT({part} FROM {column})"
            for part in _HOUR_PARTS
        )
        subquery = (
            f"(SELECT MIN({column}) AS first_time, MAX({column}) AS last_time, COUNT(*) AS total "
            f"FROM {table} WHERE {column} IS NOT NULL GROUP BY {hour_key}) hours"
        )
        return sorted(map(tuple, self._reader().jdbc(self.url, subquery).collect()))


def compute_partition_boundaries(
    histogram: list[tuple[datetime, datetime, int]], num_partitions: int
) -> list[datetime]:
    """Return timestamps that split a histogram into partitions with similar row counts.

    ``histogram`` holds sorted (min time, max time, row count) buckets. Equal-width ranges would be
    skewed by outliers: rows dated 1969 and 2199 would put all other rows in a single partition.
    """
    rows_per_partition = (
        sum(int(row_count) for _, _, row_count in histogram) / num_partitions
    )
    boundaries: list[datetime] = []
    rows_seen = 0
    for start, end, row_count in histogram:
        while (
            len(boundaries) < num_partitions - 1
            and (offset := (len(boundaries) + 1) * rows_per_partition - rows_seen)
            < row_count
        ):
            boundaries.append(start + (end - start) * (offset / int(row_count)))
        rows_seen += int(row_count)
    return sorted(set(boundaries))


def build_partition_predicates(column: str, boundaries: list[datetime]) -> list[str]:
    """Build one SQL predicate per partition, so that every row matches exactly one."""
    if not boundaries:
        return ["1 = 1"]
    literals = [f"'{boundary.isoformat(' ')}'" for boundary in boundaries]
    return [
        f"{column} < {literals[0]} OR {column} IS NULL",
        *(
            f"{column} >= {low} AND {column} < {high}"
            for low, high in pairwise(literals)
        ),
        f"{column} >= {literals[-1]}",
    ]
