"""Balanced shards by histogram sort, in DataFrame functions only."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.llm.frames import free_name, stored

# Candidate boundaries counted per pass, shared among the open splitters.
PROBES = 4096
# Accepted distance of a splitter from its ideal place, as a share of a shard.
TOLERANCE = 0.005
# Rows that one task numbers.
SLOT_ROWS = 200_000
LAST = 2**62 - 1


@dataclass
class Splitter:
    """A boundary being searched: rows below it in (group, row) order go to earlier shards.

    The boundary lies in ``low``..``high`` of the order's ``depth``-th part (0:
    group, 1: row), after ``below`` weight. ``group`` is set at depth 1.
    """

    target: int
    low: int = 0
    high: int = LAST
    below: int = 0
    depth: int = 0
    group: int = 0
    key: tuple[int, int] | None = None

    def interval(self) -> tuple[int, int, int, int]:
        return self.depth, self.group, self.low, self.high


def _hashed(value: Column) -> Column:
    """A hash from 0 to LAST."""
    return F.shiftrightunsigned(F.xxhash64(value), 2)


def _settle(splitter: Splitter, counts: list, slack: float) -> None:
    """Place the splitter from exact counts below candidate boundaries, or narrow its interval.

    ``counts`` has (smallest key, largest key, weight) of each stretch between
    candidates that holds rows, in order.
    """
    below = splitter.below
    for smallest, largest, weight in counts:
        if below + weight >= splitter.target:
            break
        below += weight
    before, after = splitter.target - below, below + weight - splitter.target
    at = (lambda k: (k, 0)) if splitter.depth == 0 else (lambda k: (splitter.group, k))
    single = smallest == largest
    if min(before, after) <= slack or single and splitter.depth == 1:
        splitter.key = at(smallest) if before <= after else at(largest + 1)
    elif single:  # one large group: cut inside it
        splitter.depth, splitter.group, splitter.low, splitter.high, splitter.below = 1, smallest, 0, LAST, below
    else:
        splitter.low, splitter.high, splitter.below = smallest, largest, below


def _packed(keys: DataFrame, shards: int, total: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Large groups that fit into a shard, each with the shard that holds it, and the weight left to fill in each shard.

    Groups of more than the tolerance could not stay whole at a boundary. There
    are at most ``shards`` / ``TOLERANCE`` of them. The heaviest are placed
    first, each where most room is left.
    """
    weight = F.col("weight")
    large = (keys.groupBy("group").agg(F.sum("weight").alias("weight"))
             .where((weight * shards > TOLERANCE * total) & (weight * shards <= total)).collect())
    room = [(-total / shards, shard) for shard in range(shards)]
    placed = []
    for row in sorted(large, key=lambda r: (-r["weight"], r["group"])):
        left, shard = heappop(room)
        placed.append((row["group"], shard))
        heappush(room, (left + row["weight"], shard))
    return placed, [max(int(-left), 0) for left, _ in sorted(room, key=lambda r: r[1])]


def splitters(keys: DataFrame, sizes: list[int], tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """The boundaries that cut ``keys`` (group, row, weight) into weights in proportion to ``sizes``.

    Each pass counts the exact weight between evenly spaced candidates inside
    the open intervals and narrows every interval to the stretch that holds the
    ideal place, until all boundaries are within tolerance. The driver sees at
    most a few thousand counts per pass, whatever the input's size.
    """
    total = keys.agg(F.sum("weight")).first()[0] or 0
    shards, asked = len(sizes), max(sum(sizes), 1)
    found = [Splitter(target=total * sum(sizes[:i]) // asked) for i in range(1, shards)]
    while open_ones := [s for s in found if s.key is None]:
        if not total:
            return [(0, 0)] * (shards - 1)
        intervals = sorted({s.interval() for s in open_ones})
        probes = max(2, PROBES // len(intervals))
        place = None
        for i, (depth, group, low, high) in enumerate(intervals):
            value = F.col("row" if depth else "group")
            inside = value.between(low, high) & ((F.col("group") == group) if depth else F.lit(True))
            stretch = F.expr(f"{i * probes}L + ({'row' if depth else 'group'} - {low}L) div {(high - low) // probes + 1}L")
            place = F.when(inside, F.struct(stretch.alias("at"), value.alias("key"))) if place is None \
                else place.when(inside, F.struct(stretch.alias("at"), value.alias("key")))
        counted = (keys.select(place.alias("place"), "weight").where("place is not null")
                   .groupBy("place.at").agg(F.min("place.key"), F.max("place.key"), F.sum("weight")).collect())
        counts: dict[int, list] = {}
        for at, smallest, largest, weight in sorted(counted):
            counts.setdefault(at // probes, []).append((smallest, largest, weight))
        for s in open_ones:
            _settle(s, counts[intervals.index(s.interval())], tolerance * total / shards)
    return sorted(s.key for s in found)


def balanced_shards(df: DataFrame, shards: int, weight: Column, group: Column, row: Column,
                    shard_column: str = "shard", slot_column: str = "slot") -> DataFrame:
    """``df`` with a shard (from 0) and a slot in it (from 0, without gaps) for each row.

    Shards have nearly equal sums of ``weight`` (a positive long). Rows are
    ordered by a hash of ``group``, then of ``row``, and cut at the splitters.
    Rows of a group share a shard; only a group larger than a shard is cut, by
    row. Large groups are placed first, and the rest fills the shards up. Rows equal in both stay together,
    null is a value like others, and an empty input gives an empty result.
    Input columns named like the new ones are replaced.

    The rows themselves move once, to the task that numbers them. A shard is
    numbered in parts, so its size is not bounded by one task.
    """
    names = [free_name(df, n) for n in ("_group", "_row", "_weight", "_part", "_first", "_packed", "_shard")]
    own_group, own_row, own_weight, part, first, packed_group, packed_shard = names
    keyed = df.drop(shard_column, slot_column).withColumns({
        own_group: _hashed(group), own_row: _hashed(row), own_weight: weight})
    keys = stored(keyed.select(F.col(own_group).alias("group"), F.col(own_row).alias("row"),
                               F.col(own_weight).alias("weight")), "shard-keys")
    placed, room = _packed(keys, shards, keys.agg(F.sum("weight")).first()[0] or 0)
    # At most shards / TOLERANCE rows.
    packed = F.broadcast(df.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps([{"of": group, "shard": shard} for group, shard in placed])), "array<struct<of:bigint,shard:int>>")).alias(packed_group, packed_shard)))
    cuts = splitters(keys.join(packed, F.col("group") == F.col(packed_group), "left_anti"), room)
    parts = max(16, keys.count() // (shards * SLOT_ROWS) + 1)

    def shard_of(g: Column, r: Column) -> Column:
        passed = [F.when((g > a) | ((g == a) & (r >= b)), 1).otherwise(0) for a, b in cuts]
        return F.coalesce(packed_shard, reduce(Column.__add__, passed, F.lit(0)).cast("int"))

    def part_of(g: Column, r: Column) -> Column:
        return F.pmod(F.hash(g, r), F.lit(parts))

    sizes = (keys.join(packed, F.col("group") == F.col(packed_group), "left").groupBy(shard_of(F.col("group"), F.col("row")).alias(shard_column),
                          part_of(F.col("group"), F.col("row")).alias(part)).count())
    within = F.expr(f"sum(count) over (partition by `{shard_column}` order by `{part}`) - count")
    firsts = stored(sizes.select(shard_column, part, within.alias(first)), "shard-parts")
    numbered = keyed.join(packed, F.col(own_group) == F.col(packed_group), "left").withColumns({shard_column: shard_of(F.col(own_group), F.col(own_row)),
                                part: part_of(F.col(own_group), F.col(own_row))})
    number = F.expr(f"row_number() over (partition by `{shard_column}`, `{part}` order by `{own_group}`, `{own_row}`)")
    return (numbered.withColumn(slot_column, number.cast("long"))
            .join(firsts, [shard_column, part])
            .withColumn(slot_column, F.col(slot_column) - 1 + F.col(first))
            .select(*[c for c in df.columns if c.lower() not in (shard_column.lower(), slot_column.lower())],
                    shard_column, slot_column))
