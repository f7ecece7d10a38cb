"""Continuous ingest of sign-in requests into the event log."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from authlens.operators.ingest import to_login_events
from authlens.sources.event_log import append_events


def ingest_stream(raw: DataFrame, log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream appending pseudonymized events from ``raw`` requests to the log at ``log``.

    Each micro-batch is a named batch of the log, so one that is retried after
    a failure replaces its own rows, and other jobs may append to the same log.
    A restart with the same checkpoint resumes after the last committed batch.
    Credentials are dropped in the projection, before the sink.
    """
    return append_stream(to_login_events(raw), log, checkpoint, available_now)


def append_stream(events: DataFrame, log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream appending login events to the log at ``log``, as named batches like ``ingest_stream``."""
    stream, tried = hashlib.sha256(checkpoint.encode()).hexdigest()[:16], set()

    def write(batch: DataFrame, batch_id: int) -> None:
        # A run's first batch may have been tried by the run before it.
        append_events(batch, log, f"stream-{stream}-{batch_id}", fresh=bool(tried) and batch_id not in tried)
        tried.add(batch_id)

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
