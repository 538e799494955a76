"""Running a stream with a checkpoint and a one-second trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_checkpointed(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str | None = "1 second",
    available_now: bool = False,
    name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Starts ``handler`` on every micro-batch of ``stream``.

    Offsets and commits go to ``checkpoint``, so after a stop or crash the
    query resumes after the last committed batch, and a batch that was running
    is handed to the handler again with the same id.  ``available_now``
    processes what is there and stops (backfills and tests); otherwise a
    processing-time trigger of ``trigger`` runs continuously.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
