"""Nearest neighbours by inner product, over randomly rotated one-bit codes.

Indexing rotates every vector's direction into `CODE_BITS` dimensions and keeps the signs, packed, with two numbers: a scale that makes
signs times a rotated query an unbiased estimate of the inner product, and how far the estimate can be off. Searching estimates
all products from the codes. Only vectors whose upper bound reaches what the best ones found so far have for certain are read in full,
and their exact products decide. Queries go to the tasks in blocks of bounded size; the vectors stay where they are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.staging import stage

#: Bits of a code; vectors of more components get as many bits as components.
CODE_BITS = 256
#: Standard deviations that an estimate may be off. Beyond 3.5 lies one in 4,000.
CERTAINTY = 3.5
#: Vectors and queries compared at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 128
#: Components of the queries of one pass, 8 bytes each, on average: queries are dealt to passes by a hash.
PASS_COMPONENTS = 2_000_000
_CODES = "id long, vector array<double>, code binary, scale double, error double"
_rotations: dict[int, np.ndarray] = {}


def _rotation(width: int) -> np.ndarray:
    """A random matrix with orthonormal rows that takes vectors of `width` components to code dimensions; always the same one."""
    if width not in _rotations:
        square = np.random.default_rng(width).standard_normal((max(CODE_BITS, -(-width // 8) * 8), width))
        _rotations[width] = np.linalg.qr(square)[0].T
    return _rotations[width]


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Codes of the usable vectors; rows of a batch are taken together by their number of components."""
    for batch in batches:
        ids, rows = batch.column(0).to_numpy(), batch.column(1)
        lengths = rows.value_lengths().to_numpy()
        for width in np.unique(lengths):
            own = np.flatnonzero(lengths == width)
            vectors = rows.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False).reshape(len(own), width)
            size = np.abs(vectors).max(1)
            norm = size * np.linalg.norm(vectors / size[:, None], axis=1)
            rotated = (vectors / norm[:, None]) @ _rotation(width)
            spread, bits = np.abs(rotated).sum(1), rotated.shape[1]
            aligned = spread / math.sqrt(bits)
            error = norm * np.sqrt(np.maximum(1 - aligned**2, 0) / (bits - 1)) / aligned
            codes = [c.tobytes() for c in np.packbits(rotated > 0, axis=1)]
            columns = [pa.array(ids[own]), rows.take(pa.array(own)), pa.array(codes, pa.binary()), pa.array(norm / spread), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "code", "scale", "error"])


def build_index(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """The staged codes of all usable rows: `id`, `vector`, `code`, `scale`, `error`.

    A vector that is null, empty or zero, or has a null or non-finite component, has no direction and is left out, as are rows without `key`.
    """
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    found = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    found = found.where(F.col("id").isNotNull() & F.forall("vector", usable) & F.exists("vector", lambda x: x != 0))
    return stage(found.mapInArrow(_encode, _CODES))


class _Best:
    """The best exact results so far of a block of queries of equal width."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.norms = np.linalg.norm(queries, axis=1)
        self.rotated = (queries @ _rotation(queries.shape[1])).astype(np.float32)
        self.found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        self.least = np.full(len(ids), -np.inf)

    def look(self, ids: np.ndarray, vectors: np.ndarray, signs: np.ndarray, scale: np.ndarray, error: np.ndarray) -> None:
        estimate = (self.rotated @ signs.T) * scale
        off = CERTAINTY * self.norms[:, None] * error
        estimate[self.ids[:, None] == ids] = -np.inf
        if len(ids) > self.k and np.isinf(self.least).any():
            # Nothing exact to go by yet: k vectors reach at least this much.
            self.least = np.maximum(self.least, np.partition(estimate - off, -self.k, axis=1)[:, -self.k])
        asking, near = np.nonzero((estimate + off >= self.least[:, None]) & (estimate > -np.inf))
        score = np.concatenate([(self.queries[asking[at : at + 65536]] * vectors[near[at : at + 65536]]).sum(1) for at in range(0, len(asking), 65536)] or [np.empty(0)])
        asked, found, score = (np.concatenate(c) for c in zip(self.found, (asking, ids[near], score)))
        order = np.lexsort((found, -score, asked))
        asked, found, score = asked[order], found[order], score[order]
        rank = np.arange(len(asked)) - np.searchsorted(asked, asked)
        last = asked[rank == self.k - 1]
        self.least[last] = score[rank == self.k - 1]
        self.found = tuple(c[rank < self.k] for c in (asked, found, score))


def _nearest(index: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """The `k` best rows that each task finds for the queries of one pass."""
    by_width, lengths = {}, queries["vector"].combine_chunks().value_lengths().to_numpy()
    for width in np.unique(lengths):
        own = queries.filter(pa.array(lengths == width))
        by_width[int(width)] = (own["id"].to_numpy(), own["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width))
    shared = index.sparkSession.sparkContext.broadcast(by_width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {
            width: [_Best(ids[at : at + BLOCK_QUERIES], vectors[at : at + BLOCK_QUERIES], k) for at in range(0, len(ids), BLOCK_QUERIES)]
            for width, (ids, vectors) in shared.value.items()
        }
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                block = batch.slice(at, BLOCK_VECTORS)
                lengths = block.column(1).value_lengths().to_numpy()
                for width in np.unique(lengths):
                    part = block.filter(pa.array(lengths == width))
                    ids, scale, error = (part.column(c).to_numpy() for c in (0, 3, 4))
                    vectors = part.column(1).flatten().to_numpy().reshape(-1, width)
                    codes = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint8).reshape(len(ids), -1)
                    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
                    for some in best.get(int(width), ()):
                        some.look(ids, vectors, signs, scale, error)
        for some in (b for blocks in best.values() for b in blocks):
            asked, found, score = some.found
            yield pa.RecordBatch.from_arrays([pa.array(some.ids[asked]), pa.array(found), pa.array(score)], names=["query_id", "id", "score"])

    found = stage(index.mapInArrow(run, "query_id long, id long, score double"))
    shared.destroy()
    return found


def nearest_neighbours(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20) -> DataFrame:
    """`query_id`, `rank`, `key`, `score`: for each row where `is_query` holds, the `k` others with the largest inner product.

    `is_query` is an expression over `key`. Scores are exact, in double precision; ties go to the lower `key`. All rows are searched,
    and one is missed only if its estimate is off by more than `CERTAINTY` standard deviations. Vectors without a direction take no part (see
    `build_index`), and only those of equal length are compared. Rows that repeat a `key` are results each for itself; as a query, the least of their vectors counts.
    """
    index = build_index(vectors, key, vector)
    asked = index.withColumnRenamed("id", key).where(is_query).groupBy(F.col(key).alias("id")).agg(F.min("vector").alias("vector"))
    asked = stage(asked)
    passes = math.ceil((asked.agg(F.sum(F.size("vector"))).first()[0] or 0) / PASS_COMPONENTS)
    found = [index.select(F.col("id").alias("query_id"), "id", "scale").limit(0).toDF("query_id", "id", "score")]
    for number in range(passes):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow()
        if block.num_rows:
            found.append(_nearest(index, block, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
