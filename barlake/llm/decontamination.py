"""Benchmark passages in documents: latent semantic retrieval, then word-by-word checks.

Benchmark items are cut into passages and weighted by TF-IDF, with document frequencies from the whole corpus. A randomised
singular value decomposition gives a latent space; windows of every document whose direction there is close to a
passage's are candidates. A candidate is a leak if its longest common subsequence with the item covers
most of it, or covers about half and also holds the item's answer word by word, as a paraphrase does.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.words import word_hashes

#: Items looked for in one pass. This bounds what a pass sends to every task; further items take further passes.
ITEMS_PER_PASS = 500
WINDOW, RANK, OVERSAMPLING, POWER_STEPS, PARTS = 32, 128, 8, 1, 8
#: Part of a passage's weight that a candidate window must share with it.
MIN_SHARED = 0.4
_TEXTS_AT_A_TIME = 256
#: Every ASCII character but letters and digits parts words.
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
MIN_ANSWER_WORDS = 3


@dataclass(frozen=True)
class _Items:
    ids: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray


def _plain_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes([(t or b"").translate(_PLAIN) for t in texts])


def _split(texts: list[bytes]) -> list[np.ndarray]:
    words, bounds = _plain_words(texts)
    return [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def _last_sentence(text: str) -> bytes:
    return text.rstrip(" .!?\n").replace("!", ".").replace("?", ".").replace("\n", ".").rpartition(".")[2].encode("utf-8", "replace")


def _positions(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted vocabulary; its length for words outside."""
    # Hashes spread evenly, so the search starts at the first one with the same 16 leading bits and takes few steps.
    alike = np.bincount((vocabulary >> np.uint64(48)).astype(np.int64), minlength=1 << 16)
    at = (np.cumsum(alike) - alike)[words >> np.uint64(48)]
    ended = np.append(vocabulary, np.uint64(2**64 - 1))
    for _ in range(alike.max()):
        at += ended[at] < words
    return np.where(ended[at] == words, at, len(vocabulary))


def _document_frequencies(documents: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each word is, and how many documents there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_A_TIME):
                words, bounds = _plain_words(batch.column(0).slice(at, _TEXTS_AT_A_TIME).to_pylist())
                place = _positions(vocabulary, words)
                known = np.flatnonzero(place < len(vocabulary))
                owner = np.searchsorted(bounds, known, side="right")
                once = np.unique(owner * len(vocabulary) + place[known])
                seen[:-1] += np.bincount(once % len(vocabulary), minlength=len(vocabulary))
            seen[-1] += batch.num_rows
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["word", "n"])

    found = documents.select(F.col("text").cast("binary")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(len(vocabulary) + 1, np.int64)
    totals[found["word"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return totals[:-1], int(totals[-1])


def _latent_space(spark: SparkSession, passages: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Orthonormal columns that span the leading directions of the weighted passages, one row per word.

    Randomised range finding: a random matrix is multiplied by the passages and their transpose a few times, each task
    doing so for its own passages, and made orthonormal in between.
    """
    rows = spark.createDataFrame([(p.tolist(),) for p in passages], "words array<long>").repartition(PARTS)

    def multiply(basis: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros_like(basis)
            for batch in batches:
                for words in batch.column(0).to_pylist():
                    found, times = np.unique(words, return_counts=True)
                    values = times * weights[found]
                    out[found] += np.outer(values, values @ basis[found])
            used = np.flatnonzero(out.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(out[used]), pa.list_(pa.float64()))], names=["word", "row"])

        total = np.zeros_like(basis)
        for word, row in rows.mapInArrow(part, "word long, row array<double>").toPandas().itertuples(index=False):
            total[word] += row
        return total

    width = min(RANK + OVERSAMPLING, len(passages), len(weights))
    basis = np.random.default_rng(11).standard_normal((len(weights), width))
    for _ in range(1 + POWER_STEPS):
        basis = np.linalg.qr(multiply(basis))[0]
    # Turn the basis so that its first columns are the strongest directions.
    values, turn = np.linalg.eigh(basis.T @ multiply(basis))
    return (basis @ turn[:, np.argsort(-values)])[:, :RANK]


def common_words(one: np.ndarray, other: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit per word of `one`."""
    places: dict[int, int] = {}
    for k, word in enumerate(one.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    everything = open_places = (1 << len(one)) - 1
    for word in other.tolist():
        hit = open_places & places.get(word, 0)
        open_places = ((open_places + hit) | (open_places - hit)) & everything
    return len(one) - open_places.bit_count()


def _holds(region: np.ndarray, answer: np.ndarray) -> bool:
    if len(answer) < MIN_ANSWER_WORDS or len(answer) > len(region):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(region, len(answer)) == answer).all(1).any())


def _window_starts(begins: np.ndarray, lengths: np.ndarray, step: int) -> np.ndarray:
    """Every `step`-th place of each text, from its first word to its last."""
    counts = -(-lengths // step)
    return np.repeat(begins - step * (np.cumsum(counts) - counts), counts) + step * np.arange(counts.sum())


def _window_vectors(vectors: np.ndarray, place: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Sum of the word vectors in each window. Windows overlap by quarters, so every quarter is added up once."""
    step = size // 4
    quarters, used = np.unique(starts[:, None] + np.arange(0, size, step), return_inverse=True)
    sums = vectors[place[quarters]]
    for k in range(1, step):
        sums += vectors[place[quarters + k]]
    one, two, three, four = used.reshape(-1, 4).T
    return sums[one] + sums[two] + sums[three] + sums[four]


def _find(documents: DataFrame, items: _Items, min_cosine: float, min_overlap: float, min_paraphrase: float) -> DataFrame:
    spark, vocabulary = documents.sparkSession, items.vocabulary
    frequency, n_documents = _document_frequencies(documents, vocabulary)
    weights = np.log((n_documents + 1) / (frequency + 1)) + 0.1
    passages, owners = [], []
    for k, words in enumerate(items.words):
        for start in range(0, max(1, len(words) - WINDOW // 2), WINDOW // 2):
            passages.append(_positions(vocabulary, words[start : start + WINDOW]))
            owners.append(k)
    vectors = np.vstack((weights[:, None] * _latent_space(spark, passages, weights), np.zeros((1, 1)).repeat(min(RANK, len(passages), len(weights)), 1)))
    vectors = vectors.astype(np.float32)
    latent = np.array([vectors[p].sum(0) for p in passages])
    latent /= np.maximum(np.linalg.norm(latent, axis=1), 1e-6)[:, None]
    energy = np.append(weights**2, 0)
    wanted_weight = MIN_SHARED * np.array([energy[p].sum() for p in passages])
    members = np.zeros((len(passages), len(vocabulary) + 1), bool)
    for k, passage in enumerate(passages):
        members[k, passage] = True
    # Short items are sought in windows of about their own length, where the text around them weighs little.
    sizes = np.array([min(WINDOW, -(-len(items.words[k]) // 4) * 4) for k in owners])
    groups = []
    for size in np.unique(sizes):
        group = np.flatnonzero(sizes == size)
        # A window with less weight in the group's own words than its lightest passage wants shares enough with none of them.
        groups.append((int(size), group, np.where(members[group].any(0), energy, 0), wanted_weight[group].min()))
    shared = spark.sparkContext.broadcast((items, vectors, latent, np.array(owners), energy, members, wanted_weight * (1 - 1e-6), groups))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, vectors, latent, owners, energy, members, wanted_weight, groups = shared.value
        for batch in batches:
            leaks = []
            for first in range(0, batch.num_rows, _TEXTS_AT_A_TIME):
                words, bounds = _plain_words(batch.column(1).slice(first, _TEXTS_AT_A_TIME).to_pylist())
                # Unknown words behind each text keep windows at its end from reaching into the next one.
                lengths, begins = np.diff(bounds), bounds[:-1] + WINDOW * np.arange(len(bounds) - 1)
                place = np.full(len(words) + WINDOW * len(lengths), len(items.vocabulary))
                place[np.arange(len(words)) + np.repeat(begins - bounds[:-1], lengths)] = _positions(items.vocabulary, words)
                best: dict[tuple[int, int], tuple[float, float]] = {}
                for size, group, group_energy, least in groups:
                    starts = _window_starts(begins, lengths, size // 4)
                    summed = np.concatenate(([0], np.cumsum(group_energy[place])))
                    weight = summed[starts + size] - summed[starts]
                    heavy = weight >= least * (1 - 2e-6)
                    starts, weight = starts[heavy], weight[heavy] * (1 + 1e-6)
                    for at in range(0, len(starts), 512):
                        some = starts[at : at + 512]
                        window = _window_vectors(vectors, place, some, size)
                        length = np.maximum(np.linalg.norm(window, axis=1), 1e-6)
                        product = window @ latent[group].T
                        near, found = np.divmod(np.flatnonzero(product >= (min_cosine - 1e-5) * length[:, None]), len(group))
                        enough = weight[at + near] >= wanted_weight[group[found]]
                        near, found = near[enough], found[enough]
                        passage, seen = group[found], place[some[near][:, None] + np.arange(size)]
                        common = (members[passage[:, None], seen] * energy[seen]).sum(1) >= wanted_weight[passage]
                        if not common.any():
                            continue
                        near, found, passage = near[common], found[common], passage[common]
                        # Sums by quarters are rounded differently, so the windows left are added up word by word for the score.
                        left = np.unique(near)
                        window[left] = vectors[place[some[left][:, None] + np.arange(size)]].sum(1)
                        cosine = (window @ latent[group].T)[near, found] / np.maximum(np.linalg.norm(window, axis=1), 1e-6)[near]
                        sure = cosine >= min_cosine
                        for w, p, score in zip(near[sure], passage[sure], cosine[sure]):
                            item, text = owners[p], np.searchsorted(begins, some[w], side="right") - 1
                            start, wanted = some[w] - WINDOW * text, items.words[item]
                            region = words[max(bounds[text], start - len(wanted)) : min(bounds[text + 1], start + size + len(wanted))]
                            known = best.get((text, item), (0.0, 0.0))
                            if known[0] < 1:
                                overlap = common_words(wanted, region) / len(wanted)
                                if overlap >= min_overlap or overlap >= min_paraphrase and _holds(region, items.answers[item]):
                                    best[text, item] = max(known, (overlap, float(score)))
                leaks += [(first + text, items.ids[item], *scores) for (text, item), scores in best.items()]
            rows = pa.array([x[0] for x in leaks], pa.int64())
            columns = [batch.column(0).take(rows), *(pa.array([x[k] for x in leaks], t) for k, t in ((1, pa.int64()), (2, pa.float64()), (3, pa.float64())))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "overlap", "cosine"])

    texts = documents.select("doc_id", F.col("text").cast("binary"))
    return texts.mapInArrow(search, "doc_id long, item_id long, overlap double, cosine double")


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, min_cosine: float = 0.5, min_overlap: float = 0.8, min_paraphrase: float = 0.5
) -> DataFrame:
    """`doc_id`, `item_id`, `overlap`, `cosine` for every document that holds an item of `benchmark` (`item_id`, `text`).

    Words are compared in lower case and without punctuation. `overlap` is the share of the item's words in the longest common
    subsequence with the text around the candidate. From `min_overlap` on it is a leak; from `min_paraphrase` on if
    the item's last sentence, its answer, is there too. Items and documents without words match nothing; repeated rows are reported alike.
    """
    usable = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    passes, found = math.ceil(usable.count() / ITEMS_PER_PASS), []
    for k in range(passes):
        rows = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        words = _split([r["text"].encode("utf-8", "replace") for r in rows])
        answers = _split([_last_sentence(r["text"]) for r in rows])
        full = [i for i, w in enumerate(words) if len(w)]
        if full:
            vocabulary = np.unique(np.concatenate([words[i] for i in full]))
            items = _Items([rows[i]["item_id"] for i in full], [words[i] for i in full], [answers[i] for i in full], vocabulary)
            found.append(_find(documents, items, min_cosine, min_overlap, min_paraphrase))
    if not found:
        return documents.select("doc_id", *(F.lit(None).cast(t).alias(c) for c, t in (("item_id", "long"), ("overlap", "double"), ("cosine", "double")))).limit(0)
    return reduce(DataFrame.unionAll, found)
