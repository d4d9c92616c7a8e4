"""A Merkle manifest of a table: one digest that stands for all rows, and for each row what it takes to check it alone.

Every row is a leaf. Within its group (a source, say) leaves are ordered, and each run of `FANOUT` neighbours becomes the
digest of their joined digests, level by level, until one is left; the groups' digests form a last tree in the same way.
A level is built as a pivot: conditional aggregates spread a parent's children over one column per slot. The joined columns
give the parent's digest, and those to the left and right of a child's own slot are its siblings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.ordering import numbered
from barlake.llm.staging import stage

FANOUT = 16
_SLOTS = [f"child_{k}" for k in range(FANOUT)]
_NO_SIBLINGS = "array<struct<before:string,after:string>>"


def _parent() -> Column:
    """The place of a node's parent in the next level."""
    return F.expr(f"place div {FANOUT}")


def row_digest(fields: Sequence[Column]) -> Column:
    """Hex SHA-256 of the fields: each as its length in bytes, a colon and the value, or `-` if it is null."""
    values = [c.cast("string") for c in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf gives with its siblings. It equals the manifest's root if, and only if, the row is unchanged."""
    return F.aggregate(siblings, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def proof_digest(siblings: Column) -> Column:
    """One digest of all sibling digests, from the leaf's level to the root, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The levels above `nodes` (`tree`, `size`, `place`, `digest`): parents with their children's digests, one column a slot.

    `size` is the number of leaves of the tree. A tree that has come down to one node has no part in further levels.
    """
    levels, width, largest = [], 1, nodes.agg(F.max("size")).first()[0] or 0
    while width < largest:
        slot = F.col("place") % FANOUT
        children = (F.max(F.when(slot == k, F.col("digest"))).alias(name) for k, name in enumerate(_SLOTS))
        below = levels[-1] if levels else nodes
        parents = below.where(F.col("size") > width).groupBy("tree", "size", _parent().alias("place")).agg(*children)
        levels.append(stage(parents.withColumn("digest", F.sha2(F.concat_ws("", *_SLOTS), 256))))
        width *= FANOUT
    return levels


def _tops(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The last digest of every tree: `tree`, `top`."""
    last = [level.where(F.col("size") <= FANOUT**k) for k, level in enumerate([nodes, *levels])]
    return reduce(DataFrame.unionAll, (level.select("tree", F.col("digest").alias("top")) for level in last))


def _with_siblings(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """`nodes` with `siblings`: for each level up to the top, the joined digests before and after the own one."""
    own, above = F.col("place") % FANOUT, None
    for level in [*reversed(levels), nodes]:
        none = F.array().cast(_NO_SIBLINGS)
        if above is None:
            above = level.withColumn("siblings", none)
            continue
        parents = above.select(F.col("tree").alias("of"), F.col("place").alias("parent"), F.col("siblings").alias("further"), *(F.col(c).alias(f"own_{c}") for c in _SLOTS))
        side = lambda there: F.concat_ws("", *(F.when(there(k), F.col(f"own_{c}")) for k, c in enumerate(_SLOTS)))
        here = F.struct(side(lambda k: own > k).alias("before"), side(lambda k: own < k).alias("after"))
        siblings = F.when(F.col("parent").isNotNull(), F.concat(F.array(here), "further")).otherwise(none)
        joined = level.join(parents, (F.col("tree") == F.col("of")) & (_parent() == F.col("parent")), "left")
        above = joined.select(*level.columns, siblings.alias("siblings"))
    return above


def build_manifest(rows: DataFrame, fields: Sequence[str], group: str, key: str, keep: Mapping[str, Column] | None = None) -> DataFrame:
    """`key`, `leaf`, `subroot`, `root`, `siblings` and the `keep` columns, for every row of `rows`.

    `leaf` is the digest of `fields`, `subroot` that of the row's `group`, `root` that of the whole table. Groups and the
    rows in them are ordered by value, null first; rows with the same `key` by their digests. Repeated rows are leaves of
    their own. A table of one row has its leaf as root; an empty one gives an empty result. `keep` takes expressions over `rows`.
    """
    kept = F.struct(F.lit(0).alias("none"), *(c.alias(name) for name, c in (keep or {}).items()))
    leaves = stage(rows.select(F.col(group).alias("group"), F.col(key).alias("key"), row_digest([F.col(c) for c in fields]).alias("digest"), kept.alias("kept")))
    order = [F.asc_nulls_first("group"), F.asc_nulls_first("key"), F.asc("digest")]
    leaves = numbered(leaves, *order)
    # A group's tree is named by where it starts, which keeps the order of the groups.
    trees = stage(leaves.groupBy("group").agg(F.min("place").alias("tree"), F.count("*").alias("size")))
    placed = leaves.join(trees.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
    nodes = stage(placed.select("tree", "size", (F.col("place") - F.col("tree")).alias("place"), "digest", "key", "kept"))
    levels = _levels(nodes)

    tops = numbered(_tops(nodes, levels), "tree").select(F.col("tree").alias("group"), "place", F.col("top").alias("digest"))
    tops = stage(tops.withColumns({"tree": F.lit(0), "size": F.lit(trees.count())}))
    top_levels = _levels(tops)
    root = _tops(tops, top_levels).select(F.col("top").alias("root"))
    subroots = _with_siblings(tops, top_levels).select(F.col("group").alias("of"), F.col("digest").alias("subroot"), F.col("siblings").alias("further"))
    subroots = stage(subroots.join(F.broadcast(root)))

    found = _with_siblings(nodes, levels).join(subroots, F.col("tree") == F.col("of"))
    siblings = F.concat("siblings", "further").alias("siblings")
    return found.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", siblings, *(F.col("kept")[name].alias(name) for name in keep or {}))
