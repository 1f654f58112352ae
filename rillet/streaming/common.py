"""Settings shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter

# Streaming jobs checkpoint every 10 seconds unless run until the available input is consumed.
CHECKPOINT_INTERVAL = "10 seconds"


def with_trigger(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    """Run until the input available now is consumed, or keep running every 10 seconds."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=CHECKPOINT_INTERVAL)


def require_checkpoint(checkpoint: str | None) -> str:
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    return checkpoint
