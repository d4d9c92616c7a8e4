"""Near-duplicate documents: an inverted join over MinHash coordinates, confirmed on full shingle sets.

1. Every document gets its set of word shingles, an identity of that set, and a signature of
   MinHash coordinates. Documents with equal sets form one class; only its first member goes on.
2. Classes are posted under each (coordinate, value) pair of their signature. Two sets that are similar
   enough agree in at least `MATCHES` coordinates, so a class with fewer shared pairs is done, and
   any other needs posting only under its rarest ones: all but `MATCHES - 1` (prefix and skip).
3. In every posting list each class is compared with a leader, not with all others. Candidates that
   agree often enough are confirmed on their whole texts, and the links joined into components.
4. Where a list still spans several components, the members outside its largest one are compared
   with the whole list, so that no link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.staging import stage
from barlake.llm.words import mix, shingle_sets

COORDINATES = 16
#: Coordinates that must agree. Sets with a similarity of 0.8 miss this with a chance of 3 in 100,000.
MATCHES = 6
#: Orders in which the leader of a posting list is drawn; lists of one group then share few leaders.
LEADER_ORDERS = 3
#: Members that only one of two sets has flip a bit each, so the sets differ in no fewer members than bits.
PARITY_BITS = 1024
_TEXTS_AT_A_TIME = 256
#: What two rows are compared by, in plain columns, which keeps the compiled join condition small: the number of
#: shingles, the last byte of every coordinate in two integers, and the parity bits in sixteen.
_COMPARED = ("size", "bytes_0", "bytes_1", *(f"parity_{k}" for k in range(PARITY_BITS // 64)))
_LOW_BITS = 0x0101010101010101
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, (2, COORDINATES), dtype=np.uint64) | np.uint64(1)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of MinHash coordinates per set; zeros for an empty one."""
    out = np.zeros((len(sets), COORDINATES), np.uint64)
    full = np.flatnonzero([len(s) for s in sets])
    if len(full):
        values = np.concatenate([sets[i] for i in full])
        starts = np.cumsum([0] + [len(sets[i]) for i in full[:-1]])
        for k in range(COORDINATES):
            scrambled = values * _FACTORS[0, k]
            scrambled = (scrambled ^ (scrambled >> np.uint64(32))) * _FACTORS[1, k]
            out[full, k] = np.minimum.reduceat(scrambled, starts)
    return out


def _parities(sets: list[np.ndarray]) -> np.ndarray:
    """Per set, a row of bits: whether an odd number of its members falls on the bit."""
    bits = np.concatenate(sets + [np.empty(0, np.uint64)]) % np.uint64(PARITY_BITS)
    places = np.repeat(np.arange(len(sets)) * PARITY_BITS, [len(s) for s in sets]) + bits.astype(np.int64)
    odd = np.bincount(places, minlength=len(sets) * PARITY_BITS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(sets), -1)


def _profiles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_A_TIME):
                part = batch.slice(at, _TEXTS_AT_A_TIME)
                sets = shingle_sets(part.column(1).to_pylist(), width)
                signature = _signatures(sets)
                coordinate_bytes = signature.astype(np.uint8).view(np.int64)
                parity = _parities(sets)
                identity = np.array([[s.sum(), mix(s).sum()] for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(identity[:, 0]),
                        pa.array(identity[:, 1]),
                        pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES, signature.view(np.int64).ravel()),
                        *(pa.array(column) for column in (*coordinate_bytes.T, *parity.T)),
                    ],
                    names=["doc_id", "size", "sum_1", "sum_2", "signature", *_COMPARED[1:]],
                )

    return run


def _confirmed(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_A_TIME):
                part = batch.slice(at, _TEXTS_AT_A_TIME)
                one, other = (shingle_sets(part.column(k).to_pylist(), width) for k in (2, 3))
                common = [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(one, other)]
                linked = [100 * c >= percent * (len(a) + len(b) - c) for a, b, c in zip(one, other, common)]
                yield part.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return run


def _suffixed(df: DataFrame, suffix: str) -> DataFrame:
    return df.select(*(F.col(c).alias(c + suffix) for c in df.columns))


def _may_link(percent: int) -> Column:
    """Whether rows `_a` and `_b` agree in enough coordinates and their sets don't surely differ in too many members."""

    def differing(column: str) -> Column:
        bits = F.col(f"{column}_a").bitwiseXOR(F.col(f"{column}_b"))
        for shift in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(F.lit(_LOW_BITS)))

    flipped = reduce(add, (F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in _COMPARED[3:]))
    near = flipped * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)
    return (differing("bytes_0") + differing("bytes_1") <= COORDINATES - MATCHES) & near


def _postings(classes: DataFrame) -> DataFrame:
    """Classes with the rarest coordinate values that they share with others, `tokens`."""
    tokens = classes.select("id", F.posexplode("signature")).select("id", F.xxhash64("pos", "col").alias("token"))
    shared = tokens.groupBy("token").count().where("count > 1")
    ranked = (
        tokens.join(shared, "token").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("tokens"))
        .where(F.size("tokens") >= MATCHES)
        .select("id", F.expr(f"slice(tokens, 1, size(tokens) - {MATCHES - 1}).token").alias("tokens"))
    )
    return stage(classes.join(ranked, "id").select("id", *_COMPARED, "tokens"))


def _confirm(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs `id_a`, `id_b` that are linked by their whole texts, as `a`, `b`."""
    pairs = stage(pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    return stage(both.mapInArrow(_confirmed(width, percent), "a long, b long").distinct())


def _leader_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Every class with the leaders of its posting lists."""
    posted = postings.select("id", *_COMPARED, F.explode("tokens").alias("token"))
    order = F.xxhash64("id", F.pmod("token", F.lit(LEADER_ORDERS)))
    leaders = posted.groupBy("token").agg(F.min(F.struct(order.alias("order"), "id", *_COMPARED)).alias("leader"))
    leaders = _suffixed(leaders.select("token", *(f"leader.{c}" for c in ("id", *_COMPARED))), "_a")
    return leaders.join(_suffixed(posted, "_b"), (F.col("token_a") == F.col("token_b")) & (F.col("id_a") != F.col("id_b")) & _may_link(percent))


def _remaining_pairs(postings: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Classes that still meet across components: those outside a list's largest component with the whole list."""
    posted = postings.join(found, postings["id"] == found["node"], "left").select(
        "id", *_COMPARED, "tokens", F.coalesce("component", "id").alias("component"), F.explode("tokens").alias("token")
    )
    sizes = posted.groupBy("token", "component").count()
    mixed = sizes.groupBy("token").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("n"))
    unsettled = stage(posted.join(mixed.where("n > 1").drop("n"), "token"))
    # A pair that meets in several lists is taken from one of them.
    once = F.array_min(F.array_intersect("tokens_a", "tokens_b")) == F.col("token_a")
    meet = (F.col("token_a") == F.col("token_b")) & (F.col("component_a") != F.col("component_b"))
    outside = _suffixed(unsettled.where("component != largest"), "_a")
    return outside.join(_suffixed(unsettled, "_b"), meet & _may_link(percent) & once)


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id`, `kept` for every row of `documents` (`doc_id`, `text`).

    Documents are linked when their sets of `width`-word shingles share at least `percent` per cent of
    their union; a component is what links reach, named by its least `doc_id`, the one that is kept. A text of
    fewer words is one shingle; a null text or one without words has none and is linked with nothing.
    A row without `doc_id` is no part of a component and is kept. Repeated rows are returned as often as they come.
    """
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    profiles = stage(rows.mapInArrow(_profiles(width), "doc_id long, size long, sum_1 long, sum_2 long, signature array<long>, " + ", ".join(f"{c} long" for c in _COMPARED[1:])))
    same = ["size", "sum_1", "sum_2"]
    classes = stage(
        profiles.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("signature", *_COMPARED[1:])))
        .where("id IS NOT NULL")
    )
    # A set of s shingles and another one share at most s / (s + 1) of their union.
    postings = _postings(classes.where(F.col("size") * (100 - percent) >= percent))
    links = _confirm(_leader_pairs(postings, percent), documents, width, percent)
    found = stage(connected_components(links))
    rest = _confirm(_remaining_pairs(postings, found, percent), documents, width, percent)
    if not rest.isEmpty():
        found = stage(connected_components(links.union(rest)))
    named = stage(classes.join(found, classes["id"] == found["node"], "left").select(*same, F.coalesce("component", "id").alias("component_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return profiles.join(named, same, "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
