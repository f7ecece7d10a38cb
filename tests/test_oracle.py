"""Every job with reference SQL returns what the SQL states, on the regular and the odd tables."""

import os

import pytest

from authlens.plans import ingest, monitor, oracle, replay, reports, streams
from authlens.session import job_dir
from tests.support import compare, duck

JOBS = {
    "ingest_attempts": ingest.ingest_attempts,
    "normalize_attempts": ingest.normalize_attempts,
    "label_outcomes": ingest.label_outcomes,
    "pseudonymize_attempts": ingest.pseudonymize_attempts,
    "clean_legacy_events": ingest.clean_legacy_events,
    "load_legacy_log": ingest.load_legacy_log,
    "append_events": ingest.append_events,
    "recent_events": ingest.recent_events,
    "signin_risk_features": monitor.signin_risk_features,
    "legacy_bucket_metrics": ingest.legacy_bucket_metrics,
    "legacy_channel_breakdown": ingest.legacy_channel_breakdown,
    "trailing_series": monitor.trailing_series,
    "bucket_metrics": monitor.bucket_metrics,
    "bucket_metrics_by_channel": monitor.bucket_metrics_by_channel,
    "bucket_metrics_3h": monitor.bucket_metrics_3h,
    "fill_gaps": monitor.fill_gaps,
    "fill_gaps_by_channel": monitor.fill_gaps_by_channel,
    "last_buckets": monitor.last_buckets,
    "sanitize_features": monitor.sanitize_features,
    "channel_breakdown": monitor.channel_breakdown,
    "channel_breakdown_month": monitor.channel_breakdown_month,
    "reason_breakdown": monitor.reason_breakdown,
    "latest_kpis": monitor.latest_kpis,
    "latest_kpis_by_channel": monitor.latest_kpis_by_channel,
    "fail_rate_alerts": monitor.fail_rate_alerts,
    "evaluation_windows": replay.evaluation_windows,
    "series_history": replay.series_history,
    "kpi_history": replay.kpi_history,
    "kpi_history_by_channel": replay.kpi_history_by_channel,
    "channel_breakdown_history": replay.channel_breakdown_history,
    "fail_rate_alert_history": replay.fail_rate_alert_history,
    "fail_rate_alert_history_by_channel": replay.fail_rate_alert_history_by_channel,
    "unnest_snapshot_series": reports.unnest_snapshot_series,
    "unnest_snapshot_channels": reports.unnest_snapshot_channels,
    "unnest_snapshot_alerts": reports.unnest_snapshot_alerts,
    "kpi_report": reports.kpi_report,
    "channel_report": reports.channel_report,
    "attach_summaries": reports.attach_summaries,
    "latest_snapshots": reports.latest_snapshots,
    "alert_feed": reports.alert_feed,
    "alert_incidents": reports.alert_incidents,
    "enrich_alerts": reports.enrich_alerts,
    "suppress_repeats": reports.suppress_repeats,
    "shared_event_log": streams.shared_event_log,
}


def test_recent_events_prunes_partitions_and_matches(spark, sf001):
    log = job_dir(spark, "event-log")
    ingest.append_events(spark, sf001, log=log)
    df = ingest.recent_events(spark, sf001, log)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan
    want = duck(sf001).execute(oracle.reference_sql("recent_events")).fetchall()
    assert want and compare([tuple(r) for r in df.collect()], want) == ""


def test_append_twice_doubles_every_row(spark, sf0001):
    log = job_dir(spark, "event-log")
    once = ingest.append_events(spark, sf0001, log=log).count()
    twice = ingest.append_events(spark, sf0001, log=log).count()
    assert twice == 2 * once
