"""Join helpers: broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_within(side: DataFrame, bound: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``side`` marked for broadcast when ``bound``, a proven upper limit of its rows, is small enough.

    Beyond the limit the side is left to a shuffled join, which adaptive
    execution may still turn into a broadcast from measured sizes.
    """
    return F.broadcast(side) if bound <= max_rows else side
