"""Mixing a corpus to target weights: a token budget handed down a tree of sources."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.staging import stage

#: Documents are ordered by a seeded hash; two of its digits, in this base, come first, so that the end
#: of a prefix is found from sums per digit and only the last few documents are ever sorted.
DIGIT = 256


def _share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """`budget` of every node: its weight's share of the parent's `above`, at most its `capacity`.

    What a node cannot use goes to its siblings by weight. With the nodes in order of capacity per
    weight, the level to which all are filled is the greatest of what is left per weight still open.
    """
    group = Window.partitionBy(*parent)
    ranked = group.orderBy(F.col("capacity") / F.col("weight"), *(c for c in nodes.columns if c.startswith("level_")))
    before = F.sum("capacity").over(ranked.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(ranked.rowsBetween(0, Window.unboundedFollowing))
    levels = nodes.withColumn("filled_to", (F.col("above") - F.coalesce(before, F.lit(0))) / open_weight)
    return levels.withColumn("budget", F.least("capacity", F.col("weight") * F.max("filled_to").over(group)))


def _weight(weights: Mapping[tuple, float], path: list[str]) -> Column:
    """The weight of the node at `path` among its siblings."""
    weight = F.lit(1.0)
    for names, value in weights.items():
        if len(names) == len(path):
            here = reduce(Column.__and__, (F.col(column) == name for column, name in zip(path, names)))
            weight = F.when(here, F.lit(float(value))).otherwise(weight)
    return weight


def _leaf_budgets(leaves: DataFrame, depth: int, weights: Mapping[tuple, float], budget: Column, max_epochs: int) -> DataFrame:
    parents = leaves.groupBy("root").agg(budget.cast("double").alias("above"))
    paths = [[f"level_{k}" for k in range(level + 1)] for level in range(depth)]
    # What hangs from a node without weight gives nothing, so it must not count as capacity of the nodes above.
    for path in paths:
        leaves = leaves.where(_weight(weights, path) > 0)
    for path in paths:
        parent = ["root", *path[:-1]]
        nodes = leaves.groupBy("root", *path).agg((F.sum("available") * F.lit(float(max_epochs))).alias("capacity"))
        parents = _share_out(nodes.withColumn("weight", _weight(weights, path)).join(parents, parent), parent)
        parents = parents.select("root", *path, F.col("budget").alias("above"))
    return parents


def _prefix_ends(rows: DataFrame, leaf: list[str]) -> DataFrame:
    """Per leaf, the `end` of the longest prefix, in order of `place`, with at most `left` tokens."""
    for digit in ("digit_1", "digit_2"):
        order = Window.partitionBy(*leaf).orderBy(digit)
        sums = rows.groupBy(*leaf, digit).agg(F.sum("tokens").alias("here"), F.first("left").alias("left"))
        sums = sums.withColumn("past", F.sum("here").over(order)).where("past > left")
        last = sums.groupBy(*leaf).agg(F.min(F.struct(digit, (F.col("left") - F.col("past") + F.col("here")).alias("left"))).alias("cut"))
        rows = rows.drop("left").join(last.select(*leaf, "cut.*"), [*leaf, digit])
    past = F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("past", past).where("past > left").groupBy(*leaf).agg(F.min("place").alias("end"))


def mix_sources(
    documents: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple, float],
    budget_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    whole_rows: bool = False,
) -> DataFrame:
    """How often each document is drawn: `doc_id`, the `levels`, `n_tokens` and `copies`, where at least once.

    With `whole_rows`, the drawn documents with all their columns, `n_tokens` and `copies`; columns of these two names are replaced.

    `levels` are the levels of the tree from the top, such as domain, language and source, as expressions
    over `documents`. `weights` maps a path such as `("web", "en")` to its weight among its siblings, 1 if
    not given; siblings share their parent's tokens by weight. A node can give at most `max_epochs` times its
    tokens. What it falls short of goes to its siblings, and only what they cannot give to the next level up. The whole budget
    is `budget_share` of the corpus, in tokens (runs of non-blank characters).

    A leaf draws whole epochs while its budget lasts, then the longest prefix that fits of one more, each
    epoch in its own seeded order. A null level value counts as an empty string; a null text has no tokens.
    Sources without tokens give nothing. Repeated rows are drawn alike.
    """
    names = [f"level_{k}" for k in range(len(levels))]
    leaf = ["root", *names]
    measures = [
        *(F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values())),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast("long").alias("tokens"),
        F.lit(0).alias("root"),
    ]
    rows = stage(documents.select("doc_id", *measures))
    leaves = stage(rows.groupBy(*leaf).agg(F.sum("tokens").alias("available")).where("available > 0"))
    budgets = _leaf_budgets(leaves, len(names), weights, F.sum("available") * budget_share, max_epochs)
    # The epsilon keeps a budget of just n epochs from losing one to rounding.
    whole = F.floor(F.col("above") / F.col("available") + 1e-9)
    drawn = stage(
        budgets.join(leaves, leaf).select(*leaf, whole.alias("whole"), F.greatest(F.lit(0), F.floor(F.col("above") - whole * F.col("available"))).alias("left"))
    )
    place = F.xxhash64(F.lit(seed), "whole", "doc_id")

    def placed_in_epoch(rows: DataFrame) -> DataFrame:
        return rows.join(drawn, leaf).withColumns(
            {"digit_1": F.pmod(place, F.lit(DIGIT)), "digit_2": F.pmod(F.shiftright(place, 8), F.lit(DIGIT))}
        ).withColumn("place", F.struct("digit_1", "digit_2", place.alias("hash"), "doc_id"))

    placed = placed_in_epoch(rows)
    ends = stage(_prefix_ends(placed.where("left > 0").select(*leaf, "digit_1", "digit_2", "place", "tokens", "left"), leaf))
    copies = F.col("whole") + F.coalesce(F.col("place") < F.col("end"), F.lit(False)).cast("long")
    if whole_rows:
        kept = [c for c in documents.columns if c.lower() not in ("n_tokens", "copies")]
        rows = documents.select("doc_id", F.struct(*kept).alias("document"), *measures)
        found = placed_in_epoch(rows).join(ends, leaf, "left").select("document", F.col("tokens").alias("n_tokens"), copies.alias("copies"))
        return found.where("copies > 0").select("document.*", "n_tokens", "copies")
    return (
        placed.join(ends, leaf, "left")
        .select("doc_id", *(F.col(n).alias(name) for n, name in zip(names, levels)), F.col("tokens").alias("n_tokens"), copies.alias("copies"))
        .where("copies > 0")
    )
