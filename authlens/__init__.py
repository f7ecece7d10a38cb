"""authlens: sign-in event analytics on Apache Spark.

The package turns raw sign-in requests into a pseudonymized, date-partitioned
event log, rolls the log into gap-filled per-bucket series, channel tables and
headline KPIs, scores series with an isolation forest, raises failure-rate and
model alerts, nests everything into monitor snapshots and renders de-duplicated
notifications into an outbox table, in batch and with Structured Streaming.

Every operator is a ``DataFrame -> DataFrame`` function; the jobs in
``authlens.plans`` compose them over tables in a data folder.
"""

__version__ = "0.1.0"
