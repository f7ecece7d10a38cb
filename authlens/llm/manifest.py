"""A Merkle manifest: digests that prove each row's place in a dataset.

Rows form one tree per group, and the trees' roots form a last tree. A node is
labelled with the interval of leaf ranks that it covers. Its parent is the
interval of the next level that contains it, and its siblings are what remains
of the parent's interval without its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.llm.frames import stored

# Consecutive nodes that merge into one.
FANOUT = 8
COLUMNS = ["leaf", "subroot", "root", "path"]
PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of texts, one after another."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def record_digest(*fields: Column) -> Column:
    """Digest of a record: each field with its length in bytes, so that no two records run into the same text."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def proof_digest(path: Column) -> Column:
    """Digest of all siblings along a path, from the leaf to the root, left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def folded(path: Column, leaf: Column) -> Column:
    """The root that follows from a leaf digest and its siblings; equals the manifest's root if nothing has changed."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``rank`` (from 0) inside their tree by (key, digest), and the tree's number of leaves.

    Ranges of rows are numbered on their own and shifted by the sizes of the
    ranges before them, so a tree may outgrow a task by any factor.
    """
    dealt = stored(rows.repartitionByRange("tree", "key", "digest").withColumn("part", F.spark_partition_id()), "leaves")
    sizes = dealt.groupBy("tree", "part").agg(F.count("*").alias("size")).select(
        F.col("tree").alias("of_tree"), F.col("part").alias("of_part"),
        F.expr("sum(size) over (partition by tree order by part) - size").alias("before"),
        F.expr("sum(size) over (partition by tree)").alias("leaves"))
    numbered = dealt.withColumn("place", F.expr("row_number() over (partition by tree, part order by key, digest) - 1"))
    return (numbered.join(sizes, F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("part") == F.col("of_part")))
            .withColumn("rank", F.col("before") + F.col("place")))


def _merged(nodes: DataFrame, level: int) -> DataFrame:
    """Nodes of ``level``: each covers up to ``FANOUT`` consecutive ones of the level below.

    A tree with one leaf has no merges: its node takes over the leaf's digest.
    """
    bucket = F.expr(f"low div {FANOUT ** level}L")
    children = F.sort_array(F.collect_list(F.struct(*[c for c in nodes.columns if c not in ("tree", "leaves")])))
    runs = nodes.groupBy("tree", "leaves", bucket.alias("bucket")).agg(children.alias("children"))
    own = digest(F.array_join("children.digest", ""))
    return runs.select("tree", "leaves", F.col("children")[0]["low"].alias("low"),
                       F.element_at("children", -1)["high"].alias("high"),
                       F.when(F.col("leaves") == 1, F.col("children")[0]["digest"]).otherwise(own).alias("digest"), "children")


def _step(children: Column, low: Column, high: Column) -> Column:
    """The siblings of a node: its parent's interval without its own, as the digests before and after it."""
    before = F.filter(children, lambda c: c["high"] <= low)
    after = F.filter(children, lambda c: c["low"] >= high)
    return F.struct(F.array_join(before["digest"], "").alias("before"), F.array_join(after["digest"], "").alias("after"))


def _levels(rows: DataFrame) -> list[DataFrame]:
    """All nodes above the leaves (tree, key, digest, row), level by level, each stored."""
    leaves = _ranked(rows).select("tree", "leaves", F.col("rank").alias("low"), (F.col("rank") + 1).alias("high"), "digest", "row")
    levels = [stored(_merged(leaves, 1), "nodes")]
    largest = levels[0].agg(F.max("leaves")).first()[0] or 0
    while FANOUT ** len(levels) < largest:
        below = levels[-1].where(F.col("leaves") > FANOUT ** len(levels)).drop("children")
        levels.append(stored(_merged(below, len(levels) + 1), "nodes"))
    return levels


def _tops(levels: list[DataFrame]) -> list[DataFrame]:
    """The nodes of each level that are the root of their tree."""
    return [nodes.where(F.col("leaves") <= FANOUT ** level) for level, nodes in enumerate(levels, 1)]


def _with_paths(levels: list[DataFrame], above: DataFrame | None = None) -> DataFrame:
    """Every leaf's ``row`` with its ``digest``, the roots over it and its ``path`` of siblings.

    Paths grow from the top level down: a node inherits the path of the one node
    above that contains it. ``above`` has the root and path over each tree, if any.
    """
    parents = None
    for level, (nodes, top) in reversed(list(enumerate(zip(levels, _tops(levels)), 1))):
        if above is None:
            found = top.select("*", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
        else:
            found = top.join(above, F.col("tree").eqNullSafe(F.col("of_tree"))).select(
                *nodes.columns, F.col("digest").alias("subroot"), F.col("over_root").alias("root"), F.col("over_path").alias("path"))
        if parents is not None:
            bucket = F.expr(f"low div {FANOUT ** (level + 1)}L")
            over = parents.select(F.col("tree").alias("in_tree"), bucket.alias("bucket"), F.col("low").alias("from"),
                                  F.col("high").alias("to"), F.col("children").alias("siblings"), "subroot", "root", "path")
            contained = (F.col("tree").eqNullSafe(F.col("in_tree")) & (bucket == F.col("bucket"))
                         & (F.col("low") >= F.col("from")) & (F.col("high") <= F.col("to")))
            step = _step(F.col("siblings"), F.col("low"), F.col("high"))
            found = found.union(nodes.where(F.col("leaves") > FANOUT ** level).join(over, contained).select(
                *nodes.columns, "subroot", "root", F.concat(F.array(step), "path").alias("path")))
        parents = found
    leaf = parents.select("leaves", "children", "subroot", "root", "path", F.explode("children").alias("leaf"))
    own = F.when(F.col("leaves") > 1, F.array(_step(F.col("children"), F.col("leaf.low"), F.col("leaf.high")))).otherwise(F.array())
    return leaf.select("leaf.row", "leaf.digest", "subroot", "root", F.concat(own, "path").alias("path"))


def manifest(rows: DataFrame, tree: Column, key: Column, leaf: Column) -> DataFrame:
    """``rows`` with the digests ``leaf``, ``subroot`` (of their tree) and ``root`` (of all trees), and their ``path``.

    Leaves are ordered by ``key`` in each tree, trees by ``tree``, nulls first;
    rows equal in ``key`` are ordered by ``leaf``. ``path`` holds the digests
    before and after the node at each merge from the leaf to the root. Repeated
    rows are leaves of their own, and an empty table gives an empty manifest.
    Input columns named like the new ones are replaced.
    """
    kept = [c for c in rows.columns if c.lower() not in COLUMNS]
    row = F.struct(F.lit(0).alias("_"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(kept)])
    levels = _levels(rows.select(tree.alias("tree"), key.alias("key"), leaf.alias("digest"), row.alias("row")))
    roots = reduce(DataFrame.union, [top.select("tree", "digest") for top in _tops(levels)])
    united = _levels(roots.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("row")))
    above = stored(_with_paths(united).select(
        F.col("row.tree").alias("of_tree"), F.col("root").alias("over_root"), F.col("path").alias("over_path")), "tree-paths")
    return _with_paths(levels, above).select(
        *[F.col("row")[f"c{i}"].alias(c) for i, c in enumerate(kept)], F.col("digest").alias("leaf"), "subroot", "root", "path")
