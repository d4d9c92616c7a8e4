"""Exact BM25 search for many queries: blocks of queries against shards of documents.

A task reads documents into shards of bounded size. The words that most documents share make almost all matches, so their weights
stand in a matrix and are multiplied for many queries at once; all other words have postings. What a task has found so far
sets the score that later shards have to reach, and it returns only its best results at the end. Every task scores with the
statistics of the whole corpus, so merging their results is exact. Documents stay where they are read; the queries go to
all tasks, in as many passes as their bounded size takes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.staging import stage
from barlake.llm.words import word_hashes

K1, B = 1.2, 0.75
#: Terms whose weights are kept as a matrix.
COMMON = 512
#: Queries answered together, and about how many terms they may have.
TOGETHER, TOGETHER_TERMS = 128, 60_000
#: Terms of the queries of one pass, on average: queries are dealt to passes by a hash.
PASS_TERMS = 5_000_000
#: Relative rounding error allowed for when scores are compared in single precision.
SLACK = 1e-4
#: Less than any score of a document that shares a word with the query.
TINY = 1e-30


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            words, bounds = word_hashes(part.column(1).to_pylist())
            terms, counts = zip(*(np.unique(words[a:b].view(np.int64), return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])))
            columns = pa.array(terms, pa.list_(pa.int64())), pa.array([c.astype(np.int32) for c in counts], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["id", "terms", "counts"])


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all runs, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class _Queries:
    """The queries of one pass: their ids, and their terms as places in a common vocabulary."""

    def __init__(self, queries: pa.Table, n_documents: int):
        terms, df = (queries[c].combine_chunks() for c in ("term", "df"))
        self.ids, self.bounds = queries["id"].to_numpy(), np.concatenate(([0], np.cumsum(terms.value_lengths().to_numpy())))
        self.vocabulary, first, places = np.unique(terms.flatten().to_numpy(), return_index=True, return_inverse=True)
        self.terms, df = places.astype(np.int32), df.flatten().to_numpy()[first]
        self.idf = np.log1p((n_documents - df + 0.5) / (df + 0.5))
        # The column of each common term in the matrices of weights, -1 for all others.
        self.column = np.full(len(df), -1, np.int32)
        commonest = np.argsort(-df, kind="stable")[:COMMON]
        self.column[commonest] = np.arange(len(commonest))
        self._order_by_language()

    def _order_by_language(self) -> None:
        """Bring queries with the same commonest terms together: a block of one language needs few columns of the matrices."""
        sizes, column = np.diff(self.bounds), self.column[self.terms]
        first = (column >= 0) & (column < 32)
        held = np.zeros((32, len(self.ids)), bool)
        held[column[first], np.repeat(np.arange(len(self.ids)), sizes)[first]] = True
        order = np.lexsort(held[::-1])
        self.terms = self.terms[_runs(self.bounds[:-1][order], sizes[order])]
        self.ids, self.bounds = self.ids[order], np.concatenate(([0], np.cumsum(sizes[order])))

    def blocks(self) -> Iterator[range]:
        """Consecutive queries that are answered together."""
        start = 0
        while start < len(self.ids):
            full = int(np.searchsorted(self.bounds, self.bounds[start] + TOGETHER_TERMS, "right")) - 1
            yield range(start, start := max(start + 1, min(start + TOGETHER, full)))


class _Best:
    """The `k` best results of each query so far, best first; places not yet taken have score 0."""

    def __init__(self, queries: int, k: int):
        self.k, self.scores, self.documents = k, np.zeros((queries, k)), np.zeros((queries, k), np.int64)

    def add(self, block: range, rows: np.ndarray, scores: np.ndarray, documents: np.ndarray) -> None:
        """Add results of the queries of a block; `rows` are their places in it."""
        own = slice(block.start, block.stop)
        rows = np.concatenate((np.repeat(np.arange(len(block)), self.k), rows))
        scores, documents = np.concatenate((self.scores[own].ravel(), scores)), np.concatenate((self.documents[own].ravel(), documents))
        order = np.lexsort((documents, -scores, rows))
        first = np.searchsorted(rows[order], np.arange(len(block)))
        kept = order[first[:, None] + np.arange(self.k)]
        self.scores[own], self.documents[own] = scores[kept], documents[kept]


class _Shard:
    """Index of one shard for the queries of a pass: what common terms add to a score as a matrix, all others as postings.

    Documents with the same words equally often are one entry, which is scored once for all of them.
    Search runs in single precision and allows for its error; the documents found are summed again in double precision.
    """

    def __init__(self, ids: list[int], terms: list[np.ndarray], counts: list[np.ndarray], mean_length: float, queries: _Queries):
        copies: dict[bytes, tuple[list[int], np.ndarray, np.ndarray]] = {}
        for i, t, c in zip(ids, terms, counts):
            copies.setdefault(t.tobytes() + c.tobytes(), ([], t, c))[0].append(i)
        same_ids, terms, counts = ([same[c] for same in copies.values()] for c in range(3))
        copies.clear()
        self.ids, self.copies = np.concatenate(same_ids), np.array([len(same) for same in same_ids])
        self.first_id = np.cumsum(self.copies) - self.copies
        self.repeats = np.unique(self.ids, return_counts=True)[1].max()
        docs, n = np.repeat(np.arange(len(terms), dtype=np.int32), [len(t) for t in terms]), np.concatenate(counts)
        length = np.bincount(docs, n, len(terms))
        weights = n * (K1 + 1) / (n + K1 * (1 - B + B * length[docs] / mean_length))
        term = np.concatenate(terms)
        place = np.minimum(np.searchsorted(queries.vocabulary, term), len(queries.vocabulary) - 1)
        asked = queries.vocabulary[place] == term
        docs, place = docs[asked], place[asked].astype(np.int32)
        weights = queries.idf[place] * weights[asked]

        column = queries.column[place]
        common = column >= 0
        self.exact = np.zeros((len(terms), min(COMMON, len(queries.vocabulary))))
        self.exact[docs[common], column[common]] = weights[common]
        self.matrix = self.exact.T.astype(np.float32, order="C")
        rare = np.flatnonzero(~common)
        rare = rare[np.argsort(place[rare], kind="stable")]
        self.posted, self.posted_weights = docs[rare], weights[rare]
        self.posted_sizes = np.bincount(place[rare], minlength=len(queries.vocabulary)).astype(np.int32)
        self.posted_starts = np.cumsum(self.posted_sizes) - self.posted_sizes

    def search(self, queries: _Queries, block: range, best: _Best) -> None:
        """Add to `best` what this shard has for the queries of the block."""
        bounds = queries.bounds[block.start : block.stop + 1]
        terms, row = queries.terms[bounds[0] : bounds[-1]], np.repeat(np.arange(len(block)), np.diff(bounds))
        column = queries.column[terms]
        common = column >= 0
        asked = np.zeros((len(block), len(self.matrix)), np.float32)
        asked[row[common], column[common]] = 1
        sizes = self.posted_sizes[terms]
        postings = _runs(self.posted_starts[terms], sizes)
        cells = np.repeat(row * len(self.exact), sizes)
        cells += self.posted[postings]
        posted = np.bincount(cells, self.posted_weights[postings], len(block) * len(self.exact))
        used = np.flatnonzero(asked.any(0))
        scores = asked[:, used] @ self.matrix[used]
        scores += posted.reshape(scores.shape)

        least = best.scores[block.start : block.stop, -1] * (1 - SLACK)
        # Queries without enough results yet: besides their own rows, the `k` best entries are enough.
        new, enough = np.flatnonzero(least == 0), best.k + self.repeats
        if len(new) and len(self.exact) > enough:
            least[new] = np.partition(scores[new], -enough, axis=1)[:, -enough] * (1 - SLACK)
        found = np.flatnonzero(scores >= np.maximum(least, TINY).astype(np.float32)[:, None])
        row, entry = np.divmod(found, len(self.exact))
        # Summed in the same order for every document, so that copies tie exactly, also across shards.
        exact = posted[found] + np.einsum("ij,ij->i", asked[row], self.exact[entry])
        sizes = self.copies[entry]
        row, exact, documents = np.repeat(row, sizes), np.repeat(exact, sizes), self.ids[_runs(self.first_id[entry], sizes)]
        other = documents != queries.ids[block.start + row]
        best.add(block, row[other], exact[other], documents[other])


def _answer(counted: DataFrame, queries: pa.Table, n_documents: int, mean: float, k: int, shard_rows: int, shard_terms: int) -> DataFrame:
    """The best results of each task for the queries of one pass."""
    shared = counted.sparkSession.sparkContext.broadcast(_Queries(queries, n_documents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = _Best(len(queries.ids), k)

        def search_shard(shard: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
            index = _Shard(*zip(*shard), mean, queries)
            shard.clear()
            for block in queries.blocks():
                index.search(queries, block, best)

        shard, size = [], 0
        for batch in batches:
            for row, doc_id in enumerate(batch.column(0).to_pylist()):
                shard.append((doc_id, *(batch.column(c)[row].values.to_numpy() for c in (1, 2))))
                size += len(shard[-1][1])
                if len(shard) == shard_rows or size >= shard_terms:
                    search_shard(shard)
                    size = 0
        if shard:
            search_shard(shard)
        query, place = np.nonzero(best.scores)
        for at in range(0, len(query), 10_000):
            some = query[at : at + 10_000], place[at : at + 10_000]
            columns = queries.ids[some[0]], best.documents[some], best.scores[some]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "doc_id", "score"])

    found = stage(counted.mapInArrow(run, "query_id long, doc_id long, score double"))
    shared.destroy()
    return found


def search(documents: DataFrame, is_query, k: int = 10, shard_rows: int = 4_096, shard_terms: int = 1_000_000) -> DataFrame:
    """`query_id`, `rank`, `doc_id`, `score`: for each row where `is_query` holds, the `k` best other documents.

    The whole text of a row is its query, each different word counting once. Ties go to the lower `doc_id`. Only documents that share
    a word with the query are results. Rows without `doc_id` are left out, and a null text has no words.
    `doc_id` should be unique. Rows that repeat one are results each for itself, and make one query of all their words.
    """
    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"), is_query.alias("asks"))
    counted = stage(rows.select("id", "text").mapInArrow(_count_terms, "id long, terms array<long>, counts array<int>"))
    length = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    size = counted.agg(F.count("*").alias("n"), F.avg(length).alias("mean")).first()
    frequency = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).where("df > 1")
    asked = counted.join(rows.where("asks").select("id"), "id", "left_semi").select("id", F.explode("terms").alias("term"))
    queries = asked.join(frequency, "term").groupBy("id").agg(F.array_sort(F.collect_set(F.struct("term", "df"))).alias("terms"))
    queries = stage(queries.select("id", "terms.term", "terms.df"))
    passes = math.ceil((queries.agg(F.sum(F.size("term"))).first()[0] or 0) / PASS_TERMS)
    # A few long tasks for each core: what a task has found spares it work in all later shards, and it returns only its best.
    together = counted.coalesce(2 * documents.sparkSession.sparkContext.defaultParallelism)
    found = []
    for number in range(passes):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow()
        if block.num_rows:
            found.append(_answer(together, block, size["n"], size["mean"], k, shard_rows, shard_terms))
    if not found:
        return counted.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("doc_id"), F.lit(0.0).alias("score")).limit(0)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.unionAll, found).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
