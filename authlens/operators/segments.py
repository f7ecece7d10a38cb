"""Change points of a failure rate: the best split of a series into segments of constant rate."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.operators.series import bucket_totals

# Cost of each further segment, times the logarithm of the series' length.
PENALTY = 3.0
SEGMENTS = "channel string, started_at timestamp, ended_at timestamp, attempts long, failures long, fail_rate double"


def _cost(attempts: np.ndarray, failures: np.ndarray) -> np.ndarray:
    """What is left unexplained if attempts fail at one rate: their negative log likelihood."""
    passed = attempts - failures
    with np.errstate(divide="ignore", invalid="ignore"):
        return -np.where(failures > 0, failures * np.log(failures / attempts), 0) - np.where(passed > 0, passed * np.log(passed / attempts), 0)


def best_segments(attempts: np.ndarray, failures: np.ndarray, penalty: float) -> list[int]:
    """Starts of the segments with the least total cost, ``penalty`` included for each but the first.

    The best cost up to each place follows from those before it. A start that
    is already worse than the best cost here by itself can never win later and is dropped.
    """
    total = np.concatenate(([0], np.cumsum(attempts))).astype(np.float64)
    failed = np.concatenate(([0], np.cumsum(failures))).astype(np.float64)
    best, previous = np.zeros(len(attempts) + 1), np.zeros(len(attempts) + 1, np.int64)
    best[0], open_starts = -penalty, np.array([0])
    for end in range(1, len(attempts) + 1):
        costs = best[open_starts] + _cost(total[end] - total[open_starts], failed[end] - failed[open_starts])
        at = int(np.argmin(costs))
        best[end], previous[end] = costs[at] + penalty, open_starts[at]
        open_starts = np.append(open_starts[costs <= best[end]], end)
    starts, end = [], len(attempts)
    while end > 0:
        end = int(previous[end])
        starts.append(end)
    return starts[::-1]


def _split(series: pd.DataFrame) -> pd.DataFrame:
    """The segments of one channel's series."""
    series = series.sort_values("bucket")
    attempts, failures = series["attempts"].to_numpy(np.int64), series["failures"].to_numpy(np.int64)
    # Within a run of buckets with one rate no border is better than both of the run's ends.
    same = failures[1:] * attempts[:-1] == failures[:-1] * attempts[1:]
    runs = np.flatnonzero(np.concatenate(([True], ~same)))
    starts = runs[best_segments(np.add.reduceat(attempts, runs), np.add.reduceat(failures, runs), PENALTY * math.log(len(series)))]
    ends = np.append(starts[1:], len(series)) - 1
    counts, failed = np.add.reduceat(attempts, starts), np.add.reduceat(failures, starts)
    return pd.DataFrame({"channel": series["channel"].iloc[0], "started_at": series["bucket"].to_numpy()[starts],
                         "ended_at": series["bucket"].to_numpy()[ends], "attempts": counts, "failures": failed, "fail_rate": failed / counts})


def failure_change_points(events: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Segments of constant failure rate of each channel's series, one row each.

    ``events`` must be one row per event. A null channel is a series of its own.
    One task splits one channel; its series grows with time, not with events.
    """
    series = bucket_totals(events, bucket, ["channel"]).select("channel", "bucket", "attempts", "failures")
    return series.groupBy("channel").applyInPandas(_split, SEGMENTS)
