"""Declared schemas of the tables the jobs read and write. Nothing is inferred."""

from pyspark.sql import types as T

LOGIN_EVENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("user_hash", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("ua", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("fail_reason", T.StringType()),
    T.StructField("latency_ms", T.LongType()),
])

EVENT_COLUMNS = [f.name for f in LOGIN_EVENTS.fields]

# The event log on disk: the events plus their UTC date as partition column.
EVENT_LOG = T.StructType(LOGIN_EVENTS.fields + [T.StructField("event_date", T.DateType())])

LEGACY_LOGIN_EVENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ts", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("user_hash", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("ua", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("result", T.StringType()),
    T.StructField("fail_reason", T.StringType()),
    T.StructField("latency_ms", T.StringType()),
])

LOGIN_ATTEMPTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("email", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("ua", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("client_host", T.StringType()),
    T.StructField("header_ua", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("fail_reason", T.StringType()),
    T.StructField("latency_ms", T.LongType()),
])

METRIC_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("monitor", T.StringType()),
    T.StructField("as_of", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ALERT_HISTORY = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("monitor", T.StringType()),
    T.StructField("as_of", T.TimestampType()),
    T.StructField("time", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("message", T.StringType()),
])

EVAL_INSTANTS = T.StructType([
    T.StructField("instant_id", T.LongType()),
    T.StructField("as_of", T.TimestampType()),
])

# Requests of dashboards to evaluate the log.
MONITOR_POLLS = T.StructType([T.StructField("poll_id", T.LongType()), T.StructField("as_of", T.TimestampType())])

TABLES = {
    "login_events": LOGIN_EVENTS,
    "legacy_login_events": LEGACY_LOGIN_EVENTS,
    "login_attempts": LOGIN_ATTEMPTS,
    "metric_snapshots": METRIC_SNAPSHOTS,
    "alert_history": ALERT_HISTORY,
    "eval_instants": EVAL_INSTANTS,
    "monitor_polls": MONITOR_POLLS,
}

# Parsed form of a stored snapshot body (the monitor's JSON response).
SNAPSHOT_BODY = T.StructType([
    T.StructField("kpis", T.StructType([
        T.StructField("attempts", T.LongType()),
        T.StructField("failures", T.LongType()),
        T.StructField("failRate", T.DoubleType()),
        T.StructField("highRisk", T.LongType()),
    ])),
    T.StructField("timeseries", T.ArrayType(T.StructType([
        T.StructField("ts", T.StringType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("failures", T.LongType()),
    ]))),
    T.StructField("byChannel", T.ArrayType(T.StructType([
        T.StructField("channel", T.StringType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("failures", T.LongType()),
        T.StructField("failRate", T.DoubleType()),
    ]))),
    T.StructField("alerts", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("message", T.StringType()),
    ]))),
    T.StructField("summary", T.StringType()),
])

KPIS = T.StructType([
    T.StructField("attempts", T.LongType()),
    T.StructField("failures", T.LongType()),
    T.StructField("fail_rate", T.DoubleType()),
    T.StructField("high_risk", T.LongType()),
])

ALERT_TEXT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("message", T.StringType()),
])
