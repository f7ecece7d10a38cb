"""Coordinated attacks: failed sign-ins tied together by shared accounts, addresses and devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authlens.functions.timecols import micros
from authlens.operators.components import connected_components
from authlens.operators.identity import COLUMNS, digest, identities
from authlens.operators.series import is_failure
from authlens.sources.sinks import stored

REACH = "10 minutes"
MIN_ACCOUNTS = 5
# Spans into which the history of a value is cut, so that a very common one is spread over many tasks.
SPAN = micros("1 hour")


def failure_links(failures: DataFrame, reach: str = REACH) -> DataFrame:
    """Pairs (a, b) of ids that tie together all failures within ``reach`` that share a value.

    Of each value's failures in order of time, only neighbours are linked; the
    rest follows. Neighbours are found inside each span. The last failure before
    a span comes from a table with one row per value and span.
    """
    at = F.unix_micros("ts")
    named = F.array(*[F.struct(F.lit(kind).alias("kind"), digest(value).alias("value")) for kind, value in identities().items()])
    shared = (failures.select("id", at.alias("at"), F.explode(named).alias("name")).where("name.value is not null")
              .select("id", "at", "name.*", F.floor(F.col("at") / SPAN).alias("span")))
    here = F.struct("at", "id")
    inside = shared.withColumn("before", F.lag(here).over(Window.partitionBy("kind", "value", "span").orderBy("at", "id")))
    spans = shared.groupBy("kind", "value", "span").agg(F.min(here).alias("first"), F.max(here).alias("last"))
    across = spans.select("first.*", F.lag("last").over(Window.partitionBy("kind", "value").orderBy("span")).alias("before"))
    near = F.col("at") - F.col("before.at") <= micros(reach)
    return inside.select("at", "id", "before").union(across.select("at", "id", "before")).where(near).select(
        F.col("before.id").alias("a"), F.col("id").alias("b"))


def campaign_members(events: DataFrame, reach: str = REACH) -> DataFrame:
    """Each failure's ``id``, ``ts``, account, address and device, with the ``campaign_id`` of all failures tied to it.

    ``events`` must be one row per event. A campaign is named after its smallest id.
    """
    failures = stored(events.where(is_failure(F.col("result"))).select("id", "ts", *COLUMNS.values()), "failures")
    groups = connected_components(failure_links(failures, reach))
    return failures.join(groups, F.col("id") == F.col("node"), "left").select(
        F.coalesce("component", "id").alias("campaign_id"), "id", "ts", *[c.alias(n) for n, c in identities().items()])


def attack_campaigns(events: DataFrame, members: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """One row per campaign of ``members`` that hit at least ``min_accounts`` accounts.

    ``accounts_entered`` counts the accounts with a success from one of its addresses while it lasted.
    Copies of an event change no count, so ``events`` may hold them.
    """
    campaigns = stored(members.groupBy("campaign_id").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("failures"),
        *[F.count_distinct(digest(F.col(n))).alias(m) for n, m in (("account", "accounts"), ("address", "addresses"), ("device", "devices"))])
        .where(F.col("accounts") >= min_accounts), "campaigns")
    hour = micros("1 hour")
    hours = F.sequence(F.floor(F.unix_micros("started_at") / hour), F.floor(F.unix_micros("ended_at") / hour))
    sources = (members.where("address is not null").select("campaign_id", "address").distinct()
               .join(campaigns.select("campaign_id", "started_at", "ended_at"), "campaign_id").withColumn("hour", F.explode(hours)))
    named = identities()
    entries = events.where("result = 'SUCCESS'").where(named["account"].isNotNull()).select(
        "ts", digest(named["account"]).alias("account"), named["address"].alias("address"), F.floor(F.unix_micros("ts") / hour).alias("hour"))
    entered = (entries.join(sources, ["address", "hour"]).where("ts between started_at and ended_at")
               .groupBy("campaign_id").agg(F.count_distinct("account").alias("accounts_entered")))
    return campaigns.join(entered, "campaign_id", "left").fillna(0, ["accounts_entered"])
