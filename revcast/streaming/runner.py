"""Running a stream to the end of its current input."""

from __future__ import annotations

from pyspark.sql import DataFrame


def run_available(stream: DataFrame, handle_batch, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now through ``handle_batch(df, batch_id)``,
    keeping progress in ``checkpoint``, then stop.  A later call with the same
    checkpoint resumes after the last committed micro-batch."""
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream failed: {err}")
