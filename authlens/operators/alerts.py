"""Alert rules, model alerts and the alert feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.textcols import fixed
from authlens.functions.timecols import epoch_seconds
from authlens.operators.ranking import with_position
from authlens.operators.series import last_buckets

ALERT_COLUMNS = ["id", "time", "severity", "type", "message"]
SPIKE_RATE = 0.4
SPIKE_MIN_ATTEMPTS = 30
MODEL_THRESHOLD = 0.6
RECENT_BUCKETS = 10

# Rule identities and texts of the two alert kinds.
SPIKE_SEVERITY, SPIKE_TYPE, SPIKE_PREFIX = "CRIT", "FAIL_RATE_SPIKE", "FR-"
MODEL_SEVERITY, MODEL_TYPE, MODEL_PREFIX = "WARN", "ML_ANOMALY", "ML-"


def spike_condition(attempts: Column, fail_rate: Column, rate: float = SPIKE_RATE,
                    min_attempts: int = SPIKE_MIN_ATTEMPTS) -> Column:
    """The failure-rate spike rule on the newest occupied bucket."""
    return (fail_rate > F.lit(rate)) & (attempts >= F.lit(min_attempts))


def spike_columns(as_of: Column, fail_rate: Column) -> list[Column]:
    """id, time, severity, type, message of a spike alert raised at ``as_of``."""
    return [
        F.concat(F.lit(SPIKE_PREFIX), epoch_seconds(as_of).cast("string")).alias("id"),
        as_of.alias("time"),
        F.lit(SPIKE_SEVERITY).alias("severity"),
        F.lit(SPIKE_TYPE).alias("type"),
        F.concat(F.lit("Fail rate "), fixed(fail_rate * F.lit(100.0), 1),
                 F.lit("% over threshold")).alias("message"),
    ]


def model_columns(as_of: Column, bucket: Column, score: Column) -> list[Column]:
    """id, time, severity, type, message of a model alert; time is the bucket start."""
    return [
        F.concat(F.lit(MODEL_PREFIX), epoch_seconds(as_of).cast("string")).alias("id"),
        bucket.alias("time"),
        F.lit(MODEL_SEVERITY).alias("severity"),
        F.lit(MODEL_TYPE).alias("type"),
        F.concat(F.lit("Model anomaly score "), fixed(score, 2)).alias("message"),
    ]


def fail_rate_alerts(kpis: DataFrame, as_of, keys: Sequence[str] = (), rate: float = SPIKE_RATE,
                     min_attempts: int = SPIKE_MIN_ATTEMPTS) -> DataFrame:
    """A CRIT spike alert for each series whose newest bucket has rate > ``rate`` and enough attempts.

    ``kpis`` comes from ``latest_kpis``; ``as_of`` is a literal instant or a
    column name present in ``kpis``. Id and time use the evaluation clock.
    """
    keys = list(keys)
    clock = F.col(as_of) if isinstance(as_of, str) and as_of in kpis.columns else F.lit(as_of).cast("timestamp")
    hits = kpis.where(spike_condition(F.col("attempts"), F.col("fail_rate"), rate, min_attempts))
    return hits.select(*keys, clock.alias("as_of"), *spike_columns(clock, F.col("fail_rate")))


def top_recent_anomaly(scored: DataFrame, keys: Sequence[str] = (), n: int = RECENT_BUCKETS) -> DataFrame:
    """Per series, the highest-scoring of its newest ``n`` buckets; ties go to the newer bucket."""
    keys = list(keys)
    recent = last_buckets(scored, n, keys)
    best = F.max(F.struct("anom_score", "bucket"))
    return (recent.groupBy(*keys).agg(best.alias("_b"))
                  .select(*keys, F.col("_b.bucket").alias("bucket"), F.col("_b.anom_score").alias("anom_score")))


def anomaly_alerts(top: DataFrame, as_of, keys: Sequence[str] = (), threshold: float = MODEL_THRESHOLD) -> DataFrame:
    """A WARN model alert for each series whose top recent score is strictly above ``threshold``."""
    keys = list(keys)
    clock = F.col(as_of) if isinstance(as_of, str) and as_of in top.columns else F.lit(as_of).cast("timestamp")
    hits = top.where(F.col("anom_score") > F.lit(threshold))
    return hits.select(*keys, clock.alias("as_of"),
                       *model_columns(clock, F.col("bucket"), F.col("anom_score")))


def all_alerts(rule_alerts: DataFrame, model_alerts: DataFrame) -> DataFrame:
    """Both kinds together; ``rule_order`` 0 marks the rule alert, which comes first."""
    return (rule_alerts.withColumn("rule_order", F.lit(0))
            .unionByName(model_alerts.withColumn("rule_order", F.lit(1))))


def severity_color(severity: Column) -> Column:
    """Display colour: CRIT red, WARN orange, INFO or missing blue, anything else gray (case-sensitive)."""
    return (F.when(severity.isNull(), F.lit("blue"))
            .when(severity == F.lit("CRIT"), F.lit("red"))
            .when(severity == F.lit("WARN"), F.lit("orange"))
            .when(severity == F.lit("INFO"), F.lit("blue"))
            .otherwise(F.lit("gray")))


def alert_feed(alerts: DataFrame, by: str = "monitor") -> DataFrame:
    """Alerts per ``by``, newest evaluation first, model alert before the rule alert of one evaluation.

    Ranks are counted per hour of ``as_of`` and offset by the newer hours, so
    a monitor with most of the alerts is still ranked by many tasks.
    """
    rule_order = F.when(F.col("type") == F.lit(SPIKE_TYPE), F.lit(0)).otherwise(F.lit(1))
    order = [F.col("as_of").desc_nulls_last(), F.col("_rule_order").desc(),
             *[F.col(c).desc_nulls_last() for c in ["alert_id", "time", "severity", "type", "message"]]]
    hour = F.floor(F.unix_seconds("as_of") / F.lit(3600))
    ranked = with_position(alerts.withColumn("_rule_order", rule_order), [by], order, hour, "feed_rank",
                           descending=True)
    return ranked.select(by, F.col("feed_rank").cast("int").alias("feed_rank"), "as_of", "alert_id", "time",
                         "severity", "type", "message", severity_color(F.col("severity")).alias("color"))
