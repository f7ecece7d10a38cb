"""From raw sign-in requests to pseudonymized login events.

Pure projections: no shuffle, so the same expressions serve batch and
streaming ingest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens import schemas

# Request defaults and outcome labels of the sign-in service.
DEFAULT_CHANNEL = "WEB"
DEFAULT_FINGERPRINT = "anon"
SUCCESS, FAILURE = "SUCCESS", "FAIL"
SUCCESS_REASON, FAILURE_REASON = "NONE", "INVALID_PW"
SUCCESS_LATENCY_MS, FAILURE_LATENCY_MS = 80, 120
CREDENTIALS = ["email", "password"]


def _present(value: Column) -> Column:
    """Null for null or empty text, else the text."""
    return F.when(value != F.lit(""), value)


def normalize_attempts(raw: DataFrame) -> DataFrame:
    """Request defaults and transport fallbacks.

    ``channel`` and ``fingerprint`` default only when absent (null); an empty
    string is kept. ``ip`` and ``ua`` fall back when null or empty: ``ip`` to
    the transport peer, ``ua`` to the agent header, then ''. ``ts`` is the
    server receive time. No trimming or case changes.
    """
    return raw.select(*normalize_attempts_columns())


def outcome_columns(ok: Column, fail_reason: Column, latency_ms: Column) -> list[Column]:
    """result, fail_reason, latency_ms from the authenticator's decision, supplied values first."""
    return [
        F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(FAILURE)).alias("result"),
        F.coalesce(fail_reason, F.when(ok, F.lit(SUCCESS_REASON)).otherwise(F.lit(FAILURE_REASON))).alias("fail_reason"),
        F.coalesce(latency_ms.cast("long"),
                   F.when(ok, F.lit(SUCCESS_LATENCY_MS)).otherwise(F.lit(FAILURE_LATENCY_MS)).cast("long")).alias("latency_ms"),
    ]


def label_outcome(attempts: DataFrame, ok: str = "ok") -> DataFrame:
    """Per request: result, failure reason and latency, preferring supplied values."""
    return attempts.select("id", *outcome_columns(F.col(ok), F.col("fail_reason"), F.col("latency_ms")))


def user_hash(email: Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 e-mail as given; a missing e-mail hashes as ''."""
    return F.sha2(F.coalesce(email, F.lit("")), 256)


def pseudonymize(attempts: DataFrame) -> DataFrame:
    """Replace the e-mail by its hash and drop the credentials."""
    return attempts.withColumn("user_hash", user_hash(F.col("email"))).drop(*CREDENTIALS)


def to_login_events(raw: DataFrame) -> DataFrame:
    """Raw requests as login events: defaults, outcome, hash; credentials never leave this step."""
    events = raw.select(*normalize_attempts_columns(), user_hash(F.col("email")).alias("user_hash"),
                        *outcome_columns(F.col("ok"), F.col("fail_reason"), F.col("latency_ms")))
    return events.select(*schemas.EVENT_COLUMNS)


def normalize_attempts_columns() -> list[Column]:
    """The projections of ``normalize_attempts`` as columns."""
    return [
        F.col("id"),
        F.col("received_at").alias("ts"),
        F.coalesce(F.col("channel"), F.lit(DEFAULT_CHANNEL)).alias("channel"),
        F.coalesce(F.col("fingerprint"), F.lit(DEFAULT_FINGERPRINT)).alias("fingerprint"),
        F.coalesce(_present(F.col("ip")), F.col("client_host")).alias("ip"),
        F.coalesce(_present(F.col("ua")), _present(F.col("header_ua")), F.lit("")).alias("ua"),
    ]
