"""A hash tree over a dataset: one root vouches for every row, and a short path proves each row.

Rows are the leaves of one tree per partition value, in id order; the roots of
these trees are the leaves of a last tree.  A level is built by joining each node
with its siblings, whose positions follow from its own, and the first node of
each run emits the parent.  Every level is written before the next one is built.
The paths are handed down the same way, from the root to the leaves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import written

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before:string,after:string>>"


def row_digest(columns: Sequence[Column | str] = COLUMNS) -> Column:
    """Hex SHA-256 of a row: each value as its UTF-8 byte count, a colon and its text; ``-`` if null."""

    def part(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)).cast("binary"), 256)


def fold(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf leads to along its path."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def path_digest(path: Column | str = "path") -> Column:
    """Hex SHA-256 of all siblings on a path, from the leaf to the root."""
    siblings = F.transform(path, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.concat_ws("", siblings).cast("binary"), 256)


def _with_slots(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number the rows of each ``tree`` from 0 in ``order``.

    Rows are range-partitioned, so a large tree spreads over many tasks; the
    counts of earlier partitions have one row for each tree in each partition.
    """
    ordered = rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id())
    ordered = written(ordered, "ordered-leaves")
    counts = ordered.groupBy("tree", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("tree", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    own = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    numbered = ordered.withColumn("slot", own - 1).join(counts, ["tree", "part"])
    return numbered.withColumn("slot", F.col("slot") + F.col("earlier")).drop("part", "earlier")


def _with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Add the digests of the other nodes of the same run, those before and those after the node."""
    place = F.col("slot") % fan_out
    siblings = []
    for shift in range(1, fan_out):
        at = F.col("slot").bitwiseXOR(1) if fan_out == 2 else F.col("slot") - place + (place + shift) % fan_out
        other = nodes.select(F.col("tree").alias("_tree"), at.alias("_at"), F.col("slot").alias("_slot"), F.col("digest").alias("_digest"))
        siblings.append(other.select("_tree", "_at", F.struct("_slot", "_digest").alias("_sibling")))
    joined = nodes.withColumn("_siblings", F.array().cast("array<struct<_slot:bigint,_digest:string>>"))
    for other in siblings:
        joined = joined.join(other, (F.col("tree") == F.col("_tree")) & (F.col("slot") == F.col("_at")), "left")
        joined = joined.withColumn("_siblings", F.array_append("_siblings", F.col("_sibling"))).drop("_tree", "_at", "_sibling")
    known = F.array_sort(F.array_compact("_siblings"))

    def side(keep) -> Column:
        return F.concat_ws("", F.transform(F.filter(known, keep), lambda s: s["_digest"]))

    sides = {"before": side(lambda s: s["_slot"] < F.col("slot")), "after": side(lambda s: s["_slot"] > F.col("slot"))}
    return joined.withColumns(sides).drop("_siblings")


def _levels(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """All levels of the trees from the leaves up; a tree ends where one node is left."""
    height, nodes = (leaves.agg(F.max("slot")).first()[0] or 0) + 1, leaves
    levels = []
    while True:
        levels.append(written(_with_siblings(nodes, fan_out), "tree-level"))
        if height == 1:
            return levels
        height = -(-height // fan_out)
        first = levels[-1].where(~_alone() & (F.col("slot") % fan_out == 0))
        parent = F.sha2(F.concat("digest", "after").cast("binary"), 256)
        nodes = first.select("tree", (F.col("slot") / fan_out).cast("long").alias("slot"), parent.alias("digest"))


def _alone() -> Column:
    """Whether a node is the only one of its tree."""
    return (F.col("slot") == 0) & (F.col("before") == "") & (F.col("after") == "")


def _handed_down(levels: list[DataFrame], above: DataFrame, fan_out: int) -> DataFrame:
    """The leaves with their subroot and path; ``above`` has the path of each tree's root (tree, path)."""
    paths = None
    for level in reversed(levels):
        roots = level.where(_alone()).join(above, "tree").withColumn("subroot", F.col("digest"))
        if paths is None:
            rows = roots
        else:
            parents = paths.select(
                F.col("tree").alias("_tree"), F.col("slot").alias("_slot"), F.col("path").alias("_path"), "subroot"
            )
            up = (F.col("tree") == F.col("_tree")) & ((F.col("slot") / fan_out).cast("long") == F.col("_slot"))
            step = F.array(F.struct("before", "after"))
            rows = level.where(~_alone()).join(parents, up).withColumn("path", F.concat(step, "_path"))
            rows = rows.drop("_tree", "_slot", "_path").unionByName(roots)
        paths = rows.drop("before", "after")
    return paths


def build_manifest(
    docs: DataFrame, columns: Sequence[str] = COLUMNS, partition: str = "lang", order: str = "doc_id", fan_out: int = 2, keep: Sequence[str] = ()
) -> DataFrame:
    """Hash every row of ``docs`` into one root, and give each row the path that proves it.

    Returns one row per document row: ``order``, the columns in ``keep``, leaf,
    subroot (of the row's ``partition`` value), root and path, whose steps hold the
    siblings before and after the node.  ``fold`` recomputes the root from a leaf.
    A run of fewer than ``fan_out`` nodes, even a single one, still gets a parent.

    Null and empty values differ; null partition values form one tree, the first.
    Rows without an id come first in their tree; rows that share an id go by their
    digest.  An empty table gives no rows.
    """
    # Names that cannot meet those of the kept columns.
    kept = F.struct(F.col(order).alias("order"), *[F.col(c).alias(f"keep{i}") for i, c in enumerate(keep)])
    tree = F.coalesce(F.concat(F.lit("="), F.col(partition).cast("string")), F.lit("-"))
    leaves = docs.select(tree.alias("tree"), row_digest(columns).alias("digest"), kept.alias("kept"))
    lower = _levels(_with_slots(leaves, ["kept.order", "digest"]), fan_out)
    subroots = None
    for level in lower:
        roots = level.where(_alone()).select("tree", "digest")
        subroots = roots if subroots is None else subroots.unionByName(roots)
    # The roots are the leaves of one more tree, in the order of their partition values.
    top = subroots.select(F.lit("").alias("tree"), "digest", F.struct(F.col("tree").alias("order")).alias("kept"))
    upper = _levels(_with_slots(top, ["kept.order"]), fan_out)
    nothing = docs.sparkSession.range(1).select(F.lit("").alias("tree"), F.array().cast(_PATH).alias("path"))
    above = written(_handed_down(upper, nothing, fan_out), "tree-roots")
    above = above.select(F.col("kept.order").alias("tree"), "path", F.col("subroot").alias("root"))
    rows = _handed_down(lower, above.select("tree", "path"), fan_out).crossJoin(F.broadcast(above.select("root").limit(1)))
    names = [F.col("kept.order").alias(order), *[F.col(f"kept.keep{i}").alias(c) for i, c in enumerate(keep)]]
    return rows.select(*names, F.col("digest").alias("leaf"), "subroot", "root", "path")
