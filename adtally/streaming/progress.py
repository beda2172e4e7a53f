"""Trigger, rate limit and checkpoint settings for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adtally.runtime.files import join_path
from adtally.sources.tables import Table
from adtally.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming query.

    Attributes:
        state: A shared directory for checkpoints and ledgers. Reuse it to resume after a restart.
        interval: The trigger interval, such as ``10 minutes``. If unset, the stream processes all
            available files and stops.
        files_per_batch: The maximum number of files per source in a micro-batch; the rest are
            deferred to later batches.
    """

    state: str
    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, warehouse: Warehouse, source: Table) -> DataFrame:
        """Read the source as a stream, applying the per-batch file limit if set."""
        options = (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )
        return warehouse.stream(source, options)

    def folder(self, target: Table, subdir: str) -> str:
        """Return the path of a state subdirectory for the stream that maintains ``target``."""
        return join_path(self.state, target.name, subdir)

    def start(
        self,
        stream: DataFrame,
        target: Table,
        on_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the stream that maintains ``target``, calling ``on_batch`` for each micro-batch."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.folder(target, "checkpoint"))
            .trigger(**trigger)
            .foreachBatch(on_batch)
            .start()
        )
