"""A catalog of a bucket's object keys, maintained from a stream of its writes."""

from pyspark.sql import DataFrame, SparkSession

from eventkeep.operators.objects import (
    TTL_DAYS,
    catalog_entries,
    build_catalog_listing,
    merge_catalog_entries,
)
from eventkeep.sources.tables import Step, SummaryTable, Table
from eventkeep.streaming.runner import StreamRunner


class ObjectCatalog:
    """Tracks each key's current version and totals so listings avoid reading object contents."""

    def __init__(self, spark: SparkSession, path: str):
        table = Table(spark, path, sort_by=["object_key"])
        self._entries = SummaryTable(table, merge_catalog_entries)

    def follow(self, writes: DataFrame, runner: StreamRunner) -> None:
        runner.run(writes, self.add)

    def add(self, writes: DataFrame, step: Step) -> None:
        self._entries.add(catalog_entries(writes), step)

    def listing(self, ttl_days: int = TTL_DAYS) -> DataFrame:
        """Return every key seen so far with its expiration time, including expired keys."""
        return build_catalog_listing(self._entries.read(), ttl_days)
