"""Suppression of repeated alerts on an alert stream, with checkpointed per-key state.

Keys (monitor|severity|type|message) are hashed into state buckets. Each
bucket's state maps its keys to their last accepted time, so one Python call
per bucket and micro-batch judges all of its rows, instead of one call per
key. Every row is judged, however late it arrives. The state of a key that
has been idle for long is dropped, by event time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from authlens.operators.notify import ALERT_FIELDS, MICROS_PER_SECOND, TTL_SECONDS, alert_key

STATE = T.StructType([T.StructField("last_accepted", T.StringType())])
# State groups, and so the most tasks that judge at once. Part of a checkpoint's layout.
STATE_BUCKETS = 512
# Event time after which an idle key is forgotten. Rows of a key may lag behind others by this much.
IDLE_SECONDS = 7 * 24 * 3600


def _judge(ttl: int, idle: int):
    def judge(bucket, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        table = json.loads(state.get[0]) if state.exists else {}
        frame = pd.concat(list(frames), ignore_index=True)
        if frame.empty:
            return
        frame = frame.sort_values(["dedup_key", "_t", "alert_id", "time"], kind="mergesort")
        keep = []
        for key, t in zip(frame["dedup_key"].tolist(), frame["_t"].tolist()):
            last = table.get(key)
            ok = last is None or t - last >= ttl
            keep.append(ok)
            if ok:
                table[key] = int(t)
        newest = max(table.values())
        state.update((json.dumps({k: v for k, v in table.items() if v + ttl + idle > newest}),))
        out = frame[keep]
        if len(out):
            yield out.drop(columns=["_t", "_bucket"])
    return judge


def suppress_stream(alerts: DataFrame, ttl: int = TTL_SECONDS, idle: int = IDLE_SECONDS,
                    buckets: int = STATE_BUCKETS) -> DataFrame:
    """Accepted alerts of a stream, judged on arrival against the key's last accepted ``as_of``.

    Among rows of one key in a micro-batch, rows are judged in (as_of,
    alert_id, time) order, to the microsecond. ``buckets`` must stay the same
    for the life of a checkpoint.
    """
    keyed = (alerts.withColumn("dedup_key", alert_key())
                   .withColumn("_t", F.unix_micros("as_of"))
                   .withColumn("_bucket", F.pmod(F.xxhash64("dedup_key"), F.lit(buckets))))
    fields = [alerts.schema[c] for c in ALERT_FIELDS] + [T.StructField("dedup_key", T.StringType())]
    out = T.StructType(fields)
    cols = [*ALERT_FIELDS, "dedup_key", "_t", "_bucket"]
    return (keyed.select(*cols).groupBy("_bucket")
                 .applyInPandasWithState(_judge(ttl * MICROS_PER_SECOND, idle * MICROS_PER_SECOND), out, STATE,
                                         "append", GroupStateTimeout.NoTimeout))
