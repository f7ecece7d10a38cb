"""Positions within groups without gathering a group in one task.

``Window.partitionBy(g).orderBy(...)`` sends all rows of a group to one
task, which stalls when one group (a busy monitor) holds a large share of
the rows. Here each group is cut into coarse bins that follow the order (for
example the hour of the row's time), rows are numbered inside each (group,
bin), and a small table of bin sizes, summed over the earlier bins of the
group, turns those numbers into positions within the group. Everything is
deterministic, so a stage recomputed after an executor loss gives the same
positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BIN = "_bin"


def bin_order(descending: bool) -> Column:
    """Order of bins matching the row order: bins of earlier rows first, a null bin last."""
    return F.col(BIN).desc_nulls_last() if descending else F.col(BIN).asc_nulls_last()


def earlier_bins(by: Sequence[str], descending: bool) -> Window:
    """Window over a group's bins, from its first bin up to the one before the current."""
    return (Window.partitionBy(*by).orderBy(bin_order(descending))
                  .rowsBetween(Window.unboundedPreceding, -1))


def join_on_bins(rows: DataFrame, table: DataFrame, by: Sequence[str]) -> DataFrame:
    """``rows`` joined with a per-(group, bin) ``table``; null group keys match each other.

    The table's key columns are renamed first: both sides usually come from
    the same DataFrame, and equal names would make the condition ambiguous.
    """
    keys = [*by, BIN]
    renamed = table.select(*[F.col(c).alias(f"_j{i}") for i, c in enumerate(keys)],
                           *[c for c in table.columns if c not in keys])
    cond = [rows[c].eqNullSafe(renamed[f"_j{i}"]) for i, c in enumerate(keys)]
    extra = [c for c in table.columns if c not in keys]
    return rows.join(renamed, cond).select(*[rows[c] for c in rows.columns], *[renamed[c] for c in extra])


def with_position(df: DataFrame, by: Sequence[str], order: Sequence[Column], bin_of: Column,
                  name: str = "position", descending: bool = False) -> DataFrame:
    """``df`` plus ``name``: the 1-based position of each row within its ``by`` group in ``order``.

    ``bin_of`` must follow ``order``: a row in an earlier bin (ascending, or
    descending when ``descending``) comes earlier in ``order``. Rows equal in
    every ordering column may take each other's positions.
    """
    by = list(by)
    binned = df.withColumn(BIN, bin_of)
    local = Window.partitionBy(*by, BIN).orderBy(*order)
    numbered = binned.withColumn("_local", F.row_number().over(local))
    sizes = binned.groupBy(*by, BIN).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(*by, BIN, F.coalesce(F.sum("_n").over(earlier_bins(by, descending)),
                                                F.lit(0)).alias("_offset"))
    joined = join_on_bins(numbered, offsets, by)
    return joined.withColumn(name, F.col("_offset") + F.col("_local")).drop(BIN, "_local", "_offset")
