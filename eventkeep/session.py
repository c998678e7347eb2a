"""SparkSession setup with recommended settings. The jobs also work with any other session."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on a hot key rely on adaptive query execution to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prevent long-running streams from accumulating a checkpoint for every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for each column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterative jobs repeat the same plans, so let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode, checksum sidecar files and parallel partition discovery only add overhead.
LOCAL_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.shuffle.partitions": "8",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("eventkeep")
    if master:
        builder = builder.master(master)
    if master and is_local_master(master):
        builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def settings_in_force(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for actions inside the block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local_master(master: str) -> bool:
    """Return whether the master URL selects single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None
