"""Structured Streaming jobs.

Each job reads a file stream, and a ``foreachBatch`` handler applies every
micro-batch to keyed tables with upserts or key replacements.  A rerun of a
batch after a failure, or a message delivered twice, therefore has no further
effect; progress is kept in the stream's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
