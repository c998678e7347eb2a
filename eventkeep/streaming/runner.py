"""Micro-batch stream execution with checkpointing."""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventkeep.operators.ordering import number_rows
from eventkeep.sources.filesystem import SharedPath
from eventkeep.sources.scratch import working_tables
from eventkeep.sources.tables import Step

BatchHandler = Callable[[DataFrame, Step], object]


@dataclass(frozen=True)
class BatchLimit:
    """The maximum rows per handler call. Larger batches are split into ranges of ``order``.

    Rows that tie on ``order`` must be exact duplicates, so that splits are deterministic on replay.
    """

    rows: int
    order: tuple[str, ...]

    def __post_init__(self):
        if self.rows < 1:
            raise ValueError("a batch must be allowed at least one row")

    def hand_over(self, batch: DataFrame, step: Step, handler: BatchHandler) -> None:
        with working_tables(batch.sparkSession) as materialise:
            # The files are sorted by row number, so each range reads only the files it overlaps.
            numbered = materialise(number_rows(batch, self.order, "_row"))
            for part in range(max(math.ceil(numbered.count() / self.rows), 1)):
                in_part = F.col("_row").between(
                    part * self.rows + 1, (part + 1) * self.rows
                )
                handler(numbered.where(in_part).drop("_row"), step._replace(part=part))


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming job with the given checkpoint location and trigger interval.

    Without ``every``, the job processes all available input and exits. With an interval such as
    "30 seconds", it runs until it is stopped.
    """

    checkpoint: str
    every: str | None = None
    limit: BatchLimit | None = None

    def run(self, stream: DataFrame, handler: BatchHandler) -> None:
        """Call ``handler`` with each micro-batch and a step that identifies it.

        On restart, Spark replays an interrupted batch with the same step. A handler that passes
        the step to each of its table writes therefore has exactly-once semantics.
        """
        spark = stream.sparkSession
        checkpoint = SharedPath(spark, self.checkpoint)
        self._note_limit(checkpoint)

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            # Batch ids start from 0 in every new checkpoint, so the step includes the query id.
            query_id = json.loads((checkpoint / "metadata").read_text())["id"]
            if self.limit:
                self.limit.hand_over(batch, Step(query_id, batch_id), handler)
            else:
                handler(batch, Step(query_id, batch_id))

        self._await(stream.writeStream.foreachBatch(handle_batch))
        if not (checkpoint / "commits").names():
            # No input has arrived yet. Process an empty batch so that the output tables exist.
            handler(spark.createDataFrame([], stream.schema), Step("no input"))

    def append_to_folder(self, stream: DataFrame, path: str) -> None:
        """Append the stream to a Parquet directory with Spark's built-in exactly-once file sink."""
        self._await(stream.writeStream.format("parquet").option("path", path))

    def _note_limit(self, checkpoint: SharedPath) -> None:
        """Persist the limit. An interrupted batch must keep its limit to avoid overlapping parts."""
        limit_file = checkpoint / "batch_limit"
        previous_limit = limit_file.read_text() if limit_file.exists() else str(None)
        if previous_limit != str(self.limit):
            if set((checkpoint / "offsets").names()) - set(
                (checkpoint / "commits").names()
            ):
                raise ValueError(
                    f"finish the stopped batch with its limit first: {previous_limit}"
                )
            limit_file.write_text(str(self.limit))

    def _await(self, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
