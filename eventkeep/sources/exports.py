"""Output files for downstream consumers: sorted CSV exports and small JSON reports.

Exports are written to a staging location and then renamed into place. The previous version is kept
under ``_superseded`` in the same directory, since a consumer may already have acted on it.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.sources.filesystem import SharedPath

EXPORT_NAME = "export_name"

# Use RFC 4180 quoting and preserve values exactly. Spark's defaults would trim whitespace,
# escape quotes with a backslash and truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv_exports(
    df: DataFrame, folder: str, names: Sequence[str], sort_by: Sequence[str]
) -> None:
    """Write one CSV export for each of ``names`` in a single Spark job.

    Rows are partitioned by ``export_name``. Each export is a directory of part files with headers.
    Read in file name order, its rows are sorted by ``sort_by``, nulls last. An empty export has
    only the header. Nulls are written as empty fields and empty strings as quoted empty fields.
    """
    target = SharedPath(df.sparkSession, folder)
    staging_dir = (target / "_drafts").make_temporary_folder("") / "exports"
    writer = df.orderBy(EXPORT_NAME, *map(F.asc_nulls_last, sort_by)).write.partitionBy(
        EXPORT_NAME
    )
    writer.options(**_CSV_OPTIONS).csv(str(staging_dir))

    header = ",".join(column for column in df.columns if column != EXPORT_NAME) + "\n"
    written_partitions = set(staging_dir.names())
    for name in names:
        partition = f"{EXPORT_NAME}={name}"
        if partition not in written_partitions:
            (staging_dir / partition / "part-00000.csv").write_text(header)
        _publish_export(staging_dir / partition, target, name)


def read_csv_exports(
    spark: SparkSession, folder: str, names: Sequence[str], schema: str
) -> DataFrame:
    """Read CSV exports, adding ``export_name`` and a ``position`` giving each one's row order."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        # The parser substitutes this sentinel for empty fields and then reads matches as null.
        # With the default (an empty string), quoted empty fields would also become null.
        nullValue=uuid.uuid4().hex,
        # The default is the NUL character, which would then be stripped from quoted values.
        charToEscapeQuoteEscaping='"',
    )
    row_id = F.monotonically_increasing_id().alias("place")
    return reader.csv([f"{folder}/{name}" for name in names]).select(
        "*",
        F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)).alias(EXPORT_NAME),
        F.struct("_metadata.file_name", row_id).alias("position"),
    )


class ReportFolder:
    """A directory of JSON reports, written in two phases so that a crash cannot lose one.

    A job stages its report before committing the change it describes and publishes it afterwards.
    If the job stops in between, the next run's ``publish`` recovers the report, provided that the
    change was committed. Otherwise the report is moved to ``_abandoned``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = SharedPath(spark, path)
        self._staged = self._folder / "_staged"

    def stage(self, change_id: str, name: str, report: Mapping[str, object]) -> None:
        (self._staged / f"{change_id}.{name}").write_text(
            json.dumps(report, indent=4) + "\n"
        )

    def publish(
        self, is_committed: Callable[[str], bool] = lambda change_id: True
    ) -> None:
        for staged_name in self._staged.names():
            change_id, _, name = staged_name.partition(".")
            if is_committed(change_id):
                _publish_export(self._staged / staged_name, self._folder, name)
            else:
                (self._folder / "_abandoned").make_folder()
                (self._staged / staged_name).move_to(
                    self._folder / "_abandoned" / staged_name
                )

    def names(self) -> list[str]:
        """List the file names of the published reports."""
        return [name for name in self._folder.names() if name.endswith(".json")]

    def read(self, schema: str) -> DataFrame:
        """Read the published reports, one row per report."""
        paths = [f"{self._folder}/{name}" for name in self.names()]
        return self._spark.read.schema(schema).json(paths, multiLine=True)


def _publish_export(staged_path: SharedPath, folder: SharedPath, name: str) -> None:
    target = folder / name
    if target.exists():
        superseded_dir = folder / "_superseded"
        superseded_dir.make_folder()
        target.move_to(superseded_dir / f"{name}.{uuid.uuid4().hex}")
    staged_path.move_to(target)
