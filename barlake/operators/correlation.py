"""Correlation of all pairs of series, as products of matrices of series by day.

The series are dealt into blocks, and each pair of blocks is one group of a shuffle. A pair of series costs six sums over its days. As matrix
products these take a small part of the time of a join by day, and no row for each pair and day ever exists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Series of a block, on average.
BLOCK = 1024
#: Days multiplied at a time, so that memory does not grow with the length of the series.
SPAN = 512
#: Rows of matrices come in multiples of this, so that every product is summed in the same way and equal series tie exactly.
TILE = 192
#: Share of the squares below which a variance may be a rounding error of a constant series.
DOUBTFUL = 1e-9
_FOUND = pa.schema([("name", pa.string()), ("other", pa.string()), ("correlation", pa.float64()), ("common", pa.int64())])


class _Block:
    """Series in the order of their names, each around its own mean."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("name")
        self.names = rows["name"].to_pylist()
        self.height = -(-len(self.names) // TILE) * TILE
        days, values = (rows[c].combine_chunks() for c in ("days", "values"))
        sizes = days.value_lengths().to_numpy()
        self.row, self.day, self.value = np.repeat(np.arange(len(sizes)), sizes), days.flatten().to_numpy(), values.flatten().to_numpy()
        self.bounds = np.concatenate(([0], np.cumsum(sizes)))
        self.centred = self.value - (np.bincount(self.row, self.value, len(sizes)) / sizes)[self.row]
        self.spans = set(np.unique(self.day // SPAN).tolist())

    def matrices(self, span: int) -> Iterator[np.ndarray]:
        """Count, sum and sum of squares of each series on each day of a span, with empty rows up to a full tile."""
        some = self.day // SPAN == span
        at, value = self.row[some] * SPAN + self.day[some] % SPAN, self.centred[some]
        for weights in (None, value, value * value):
            yield np.bincount(at, weights, self.height * SPAN).astype(float).reshape(-1, SPAN)

    def moves(self, series: int, days: np.ndarray) -> bool:
        """Whether a series has different values on `days`."""
        own = slice(self.bounds[series], self.bounds[series + 1])
        values = self.value[own][np.isin(self.day[own], days)]
        return values.min() < values.max()

    def days_of(self, series: int) -> np.ndarray:
        return self.day[self.bounds[series] : self.bounds[series + 1]]


def _correlations(a: _Block, b: _Block, min_common: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation (-inf where a pair does not count) and number of common days of each series of `a` with each of `b`."""
    n, sum_a, sum_b, squares_a, squares_b, product = (np.zeros((a.height, b.height)) for _ in range(6))
    for span in sorted(a.spans & b.spans):
        (count_a, value_a, square_a), (count_b, value_b, square_b) = a.matrices(span), b.matrices(span)
        n += count_a @ count_b.T
        sum_a += value_a @ count_b.T
        sum_b += count_a @ value_b.T
        squares_a += square_a @ count_b.T
        squares_b += count_a @ square_b.T
        product += value_a @ value_b.T
    spread_a, spread_b = n * squares_a - sum_a * sum_a, n * squares_b - sum_b * sum_b
    counts = (n >= max(min_common, 1)) & (squares_a > 0) & (squares_b > 0)
    doubtful = counts & ((spread_a <= DOUBTFUL * n * squares_a) | (spread_b <= DOUBTFUL * n * squares_b))
    for i, j in zip(*np.nonzero(doubtful)):
        counts[i, j] = a.moves(i, b.days_of(j)) and b.moves(j, a.days_of(i))
    counts &= (spread_a > 0) & (spread_b > 0)
    found = np.full(n.shape, -np.inf)
    np.divide(n * product - sum_a * sum_b, np.sqrt(spread_a * spread_b, where=counts, out=np.ones(n.shape)), where=counts, out=found)
    return found[: len(a.names), : len(b.names)], n[: len(a.names), : len(b.names)]


def _best(names: list[str], others: list[str], found: np.ndarray, common: np.ndarray, k: int) -> pa.Table:
    """The `k` best others of each series; equal ones in the order of their names."""
    k = min(k, len(others))
    least = np.partition(found, -k, axis=1)[:, -k]
    row, column = np.nonzero((found >= least[:, None]) & (found > -np.inf))
    order = np.lexsort((column, -found[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    row, column = row[kept], column[kept]
    columns = [pa.array(names, pa.string()).take(row), pa.array(others, pa.string()).take(column), found[row, column], common[row, column].astype(np.int64)]
    return pa.table(columns, schema=_FOUND)


def _compare(key: tuple[pa.Scalar, ...], rows: pa.Table, k: int, min_common: int) -> pa.Table:
    first, second = (part.as_py() for part in key)
    block = rows["block"].to_numpy()
    a = _Block(rows.filter(pa.array(block == first)))
    if first == second:
        found, common = _correlations(a, a, min_common)
        np.fill_diagonal(found, -np.inf)
        return _best(a.names, a.names, found, common, k)
    b = _Block(rows.filter(pa.array(block == second)))
    if not a.names or not b.names:
        return _FOUND.empty_table()
    found, common = _correlations(a, b, min_common)
    return pa.concat_tables([_best(a.names, b.names, found, common, k), _best(b.names, a.names, found.T, common.T, k)])


def most_correlated(values: DataFrame, name: str, day: str, value: Column, k: int, min_common: int, block: int = BLOCK) -> DataFrame:
    """`name`, `rank`, `other`, `correlation`, `common`: for each series, the `k` others that correlate most with it, by sign.

    Two series are compared over the days (dates) on which both have a value, at least `min_common`, unless one of them never moves in these.
    Every pair is computed, once for both sides. Equal correlations go by the other's name.
    """
    n_series = values.select(name).distinct().count()
    blocks = F.lit(max(1, -(-n_series // block)))
    rows = values.where(F.col(name).isNotNull() & F.col(day).isNotNull() & value.isNotNull())
    point = F.struct(F.unix_date(day).alias("day"), value.alias("value"))
    series = rows.groupBy(F.col(name).alias("name")).agg(F.array_sort(F.collect_list(point)).alias("points"))
    series = series.select("name", F.col("points.day").alias("days"), F.col("points.value").alias("values"), F.pmod(F.xxhash64("name"), blocks).alias("block"))
    met = series.withColumn("met", F.explode(F.sequence(F.lit(0).cast("bigint"), (blocks - 1).cast("bigint"))))
    pairs = met.groupBy(F.least("block", "met").alias("first"), F.greatest("block", "met").alias("second"))

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _compare(key, rows, k, min_common)

    found = pairs.applyInArrow(compare, "name string, other string, correlation double, common long")
    rank = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("correlation"), "other"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("name", "rank", "other", "correlation", "common")
