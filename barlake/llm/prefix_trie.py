"""The trie of conversation prefixes: which conversations start alike, and what caching their common turns saves.

Built as a van Emde Boas layout is, by cutting in half:

1. All conversations are cut at half depth, and each cut prefix gets a name. The upper trie holds what lies above the cut, the
   lower forests, one for each named prefix, what lies below. Both are cut again in the same round, until blocks are one turn
   deep. Equal prefixes have equal names, so the turns that share a name and a turn are one node.
2. Each node has met the root of its block in every round. Totals of a subtree are sums within blocks first; the forests'
   totals are then grafted onto the nodes above their cuts, from the coarsest cut to the finest.

The number of rounds is the logarithm of the longest conversation, and no step needs a subtree or a prefix's conversations together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.ordering import numbered
from barlake.llm.staging import stage

#: Blocks of up to so many turns of a conversation are cut inside one task, larger ones by a join.
TASK_TURNS = 1024
#: Ids that are joined to one text before the conversations that end in a node come together.
IDS_TOGETHER = 256
_NAME = "struct<a:long,b:long>"


def _name(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _signed_turns(turns: DataFrame) -> DataFrame:
    """`conv_id`, `place` of each turn in its conversation, two 64-bit signs `a` and `b` of place, role and text, and `n_bytes` of text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    signs = turns.select("conv_id", "turn", *(F.xxhash64(F.lit(k), role, text).alias(c) for k, c in enumerate("ab")), F.octet_length(text).cast("long").alias("n_bytes"))
    ordered = stage(numbered(signs, "conv_id", F.asc_nulls_first("turn"), "a", "b"))
    starts = ordered.groupBy("conv_id").agg(F.min("place").alias("start"))
    placed = ordered.join(starts, "conv_id").withColumn("place", F.col("place") - F.col("start"))
    return stage(placed.select("conv_id", "place", *(F.xxhash64(F.lit(k), "place", c).alias(c) for k, c in enumerate("ab")), "n_bytes"))


def _cut(turns: DataFrame, longest: int) -> DataFrame:
    """`turns` with `roots`: the names of the prefixes that each one's blocks hang from, the coarsest block first.

    A prefix is named by its turns' signs, xor-ed together.
    """
    turns = turns.withColumn("roots", F.array(_name(F.lit(0).cast("long"), F.lit(0).cast("long"))))
    chunked = False
    for size in (1 << k for k in range((longest - 1).bit_length(), 0, -1)):
        block, upper = F.expr(f"place div {size}"), F.expr(f"place % {size} < {size // 2}")
        if size > TASK_TURNS:
            cuts = turns.where(upper).groupBy("conv_id", block.alias("block")).agg(F.bit_xor("a").alias("cut_a"), F.bit_xor("b").alias("cut_b"))
            turns = turns.withColumn("block", block).join(cuts, ["conv_id", "block"]).drop("block")
        else:
            if not chunked:
                turns, chunked = stage(turns).withColumn("chunk", F.expr(f"place div {TASK_TURNS}")).repartition("conv_id", "chunk"), True
            within = Window.partitionBy("conv_id", "chunk", block)
            turns = turns.withColumns({f"cut_{c}": F.bit_xor(F.when(upper, F.col(c))).over(within) for c in "ab"})
        last = F.element_at("roots", -1)
        name = _name(*(last[c].bitwiseXOR(F.col(f"cut_{c}")) for c in "ab"))
        turns = turns.withColumn("roots", F.when(upper, F.col("roots")).otherwise(F.array_append("roots", name))).drop("cut_a", "cut_b")
        if size > TASK_TURNS:
            turns = stage(turns)
    return turns


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with the same name (`a`, `b`) as one row: the first id and all ids as text, at most `IDS_TOGETHER`."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, ids = (batch.column(k).to_numpy() for k in range(3))
        new = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (np.arange(1, len(a)) % IDS_TOGETHER == 0)))
        starts = np.flatnonzero(new)
        texts = [",".join(map(str, part)) for part in np.split(ids, starts[1:])]
        yield pa.RecordBatch.from_arrays([*(pa.array(c[starts]) for c in (a, b, ids)), pa.array(texts, pa.string())], names=["a", "b", "first", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all texts of a name, comma-joined. They stream through, so a name's texts are never held together."""
    open_name, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3))):
            if (a, b) == open_name:
                digest.update(f",{ids}".encode())
            else:
                if open_name:
                    done.append((*open_name, digest.hexdigest()))
                open_name, digest = (a, b), hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    yield _digest_rows([(*open_name, digest.hexdigest())] if open_name else [])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))], names=["a", "b", "digest"])


def _ends(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """For each prefix that is a whole conversation, `name` and `ends_sha256`, the digest of the conversations' ids."""
    whole = turns.groupBy("conv_id").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    named = conversations.join(whole, "conv_id", "left").select(*(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in "ab"), "conv_id")
    order = ["a", "b", "conv_id"]
    joined = stage(stage(named).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_joined_ids, "a long, b long, first long, ids string"))
    hashed = joined.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(_hashed_ids, "a long, b long, digest string")
    return hashed.select(_name(F.col("a"), F.col("b")).alias("name"), F.col("digest").alias("ends_sha256"))


def _subtree_totals(nodes: DataFrame, longest: int) -> DataFrame:
    """`name`, `leaves`, `saved`: the sums of `leaf` and `saving` over all nodes below each one."""
    sums = lambda: (F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    near = nodes.select(F.explode("roots").alias("name"), F.col("leaf").alias("leaves"), F.col("saving").alias("saved")).groupBy("name").agg(*sums())
    near = stage(nodes.select("name", "depth", "roots").join(near, "name"))
    # Nodes at multiples of the greatest block size have nothing below their block; then come those halfway between, and so on.
    size = 1 << (longest - 1).bit_length() if longest else 1
    done = near.where(F.col("depth") % size == 0)
    for level in range(size.bit_length() - 2, -1, -1):
        size = 1 << level
        grafts = done.where("depth > 0").groupBy(F.element_at("roots", -level - 1).alias("name")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        here = near.where((F.col("depth") % size == 0) & (F.col("depth") % (2 * size) != 0)).join(grafts, "name", "left")
        more = {c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("leaves", "saved")}
        done = done.unionAll(stage(here.withColumns(more).select(done.columns)))
    return done.select("name", "leaves", "saved")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in `turns` (`conv_id`, `turn`, `role`, `text`), the empty one included.

    `conv_id`: the least conversation that starts with the prefix, which names it together with `depth`, its number of turns.
    `parent_conv_id`: the same of the prefix without its last turn. `n_convs`: conversations that start with it. `n_children`: the
    different turns that follow it. `n_leaves`: prefixes from it on that nothing follows. `saved_tokens`: what caching it and all
    from it on saves, in bytes of text: each prefix's last turn once for every conversation but the first. `ends_sha256`:
    digest of the ids of the conversations that are just this prefix, in order and comma-joined.

    Turns are ordered by `turn`, null first; those that tie, by a hash of role and text. Null roles and texts count as empty. `conversations` may
    list further `conv_id`s, so that those without turns count as well. Rows without `conv_id` are left out; no conversation gives no row.
    """
    turns = _signed_turns(turns.where("conv_id IS NOT NULL"))
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionAll(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    ids = stage(ids.distinct())
    longest = (turns.agg(F.max("place")).first()[0] or 0) + 1

    own = _name(*(F.element_at("roots", -1)[c].bitwiseXOR(F.col(c)) for c in "ab"))
    held = _cut(turns, longest).groupBy(own.alias("name"), (F.col("place") + 1).alias("depth"), "roots", "n_bytes")
    nodes = held.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    zero = F.lit(0).cast("long")
    root = root.select(_name(zero, zero).alias("name"), zero.alias("depth"), F.array().cast(f"array<{_NAME}>").alias("roots"), zero.alias("n_bytes"), "conv_id", "n_convs")
    nodes = stage(nodes.unionAll(root))

    parent = F.try_element_at("roots", F.lit(-1))
    children = nodes.where("depth > 0").groupBy(parent.alias("name")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    leaf, saving = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("n_bytes")
    nodes = stage(nodes.withColumns({"leaf": leaf, "saving": saving, "parent": parent}))

    below, none = _subtree_totals(nodes, longest), F.lit(0)
    parents = nodes.where("n_children > 0").select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(below, "name", "left").join(_ends(turns, ids), "name", "left").join(parents, "parent", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaf") + F.coalesce("leaves", none)).alias("n_leaves"),
        (F.col("saving") + F.coalesce("saved", none)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
