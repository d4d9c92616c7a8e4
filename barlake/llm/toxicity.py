"""Toxic documents and the sentences that make them so, learned from document labels alone.

A document is a bag of sentences. Each sentence gets a probability from its letter n-grams, and the document is
toxic if any of them is (noisy-or), so training on document labels teaches which sentences to blame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.ngrams import lowered, slices

#: Lengths in characters, so that they span as many letters in every language. The longer one tells apart words that
#: share their syllables with harmless ones.
NGRAMS = (5, 7)
BUCKET_BITS = 21
#: Score from which a sentence counts as offending.
OFFENDING = 0.5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


@dataclass(frozen=True)
class ToxicityModel:
    #: Weight of each n-gram bucket; 0 for those that tell nothing.
    weights: np.ndarray
    bias: float


def _sentences(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and sentence of every n-gram, and start and end of each sentence in the joined parts."""
    data, _ = lowered(parts)
    ends = np.flatnonzero(_ENDS[data]) + 1
    within = (data & 0xC0) == 0x80
    first = np.flatnonzero(~within)
    letters = np.where(_LETTER[data[first]], data[first], np.uint8(32)).astype(np.uint64)
    # The bytes after a character's first one, up to three, join it.
    more = np.append(within, [False] * 3)
    for k in (1, 2, 3):
        longer = np.flatnonzero(more[first + k] & (letters >= 128))
        letters[longer] = letters[longer] << np.uint64(8) | data[first[longer] + k]
    known = letters != 32
    # An n-gram lies within a word. Those at a word's beginning come once more, marked as such; there a shorter word counts whole.
    begins = np.flatnonzero(known & ~np.append([False], known[:-1]))
    at = np.concatenate((np.flatnonzero(known), begins))
    sentence = np.searchsorted(ends, first[at], side="right")
    marked = np.arange(len(at)) >= len(at) - len(begins)
    codes, inside, buckets, sentences = np.where(marked, np.uint64(32), np.uint64(0)), np.ones(len(at), bool), [], []
    letters = np.append(letters, np.full(max(NGRAMS), 32, np.uint64))
    for k in range(max(NGRAMS)):
        inside &= letters[at + k] != 32
        codes = (codes + np.where(inside, letters[at + k], np.uint64(32))) * _FACTOR
        codes ^= codes >> np.uint64(32)
        if k + 1 in NGRAMS:
            whole = inside | marked
            buckets.append((codes[whole] * _FACTOR) >> np.uint64(64 - BUCKET_BITS))
            sentences.append(sentence[whole])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(sentences), np.concatenate(([0], ends[:-1])), ends


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bucket, how many toxic and how many other documents of the task have it."""
    seen = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        toxic = batch.column(1).to_pylist()
        for owners, parts in slices(batch.column(0).to_pylist()):
            for owner in np.unique(owners):
                buckets = _sentences([p for p, o in zip(parts, owners) if o == owner])[0]
                seen[int(toxic[owner]), np.unique(buckets)] += 1
    used = np.flatnonzero(seen.sum(0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[1, used]), pa.array(seen[0, used])], names=["bucket", "toxic", "clean"])


def _features(told: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The telling n-grams of each document's sentences."""
        for batch in batches:
            ids, toxic = batch.column(2).to_pylist(), batch.column(1).to_pylist()
            for owners, parts in slices(batch.column(0).to_pylist()):
                buckets, sentence, starts, _ = _sentences(parts)
                keep = told[buckets]
                buckets, sentence = buckets[keep], sentence[keep]
                part = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), starts[sentence], side="right")
                owner = owners[part]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[o] for o in owner], pa.int64()), pa.array([int(toxic[o]) for o in owner], pa.int64()), pa.array(sentence), pa.array(buckets)],
                    names=["doc", "toxic", "sentence", "bucket"],
                )

    return run


def fit_toxicity(labelled: DataFrame, max_documents: int = 20_000, min_documents: int = 5, min_odds: float = 6.0, steps: int = 400) -> ToxicityModel:
    """Learn from rows of `text` and `toxic` (0 or 1); rows without either are left out.

    About `max_documents` rows, drawn by a hash of their text, are read. An n-gram is telling if at least `min_documents`
    toxic documents have it and it is `min_odds` times as common in them as in others. Without toxic rows every score is 0.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int")).where("text IS NOT NULL AND toxic IS NOT NULL")
    total = labelled.count()
    if total > max_documents:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * max_documents / total))
    sample = labelled.select(F.col("text").cast("binary"), "toxic", F.xxhash64("text").alias("doc")).cache()
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    weights = np.zeros(1 << BUCKET_BITS)
    counts = sample.mapInArrow(_count, "bucket long, toxic long, clean long").groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = ((F.col("toxic") + 0.1) / (size.get(1, 0) + 1)) / ((F.col("clean") + 0.1) / (size.get(0, 0) + 1))
    telling = counts.where((F.col("toxic") >= min_documents) & (odds >= min_odds)).select("bucket", F.log(odds).alias("odds")).toPandas()
    told = np.zeros(1 << BUCKET_BITS, bool)
    told[telling["bucket"].to_numpy(np.int64)] = True
    rows = sample.mapInArrow(_features(told), "doc long, toxic long, sentence long, bucket long").distinct().toPandas()
    sample.unpersist()
    if rows.empty:
        return ToxicityModel(weights, 0.0)
    feature, names = pd.factorize(rows["bucket"])
    sentence, _ = pd.factorize(pd.MultiIndex.from_frame(rows[["doc", "sentence"]]))
    doc_of, _ = pd.factorize(rows["doc"])
    n_sentences, n_docs = sentence.max() + 1, doc_of.max() + 1
    doc, label = np.zeros(n_sentences, np.int64), np.zeros(n_docs)
    doc[sentence], label[doc_of] = doc_of, rows["toxic"]
    start = telling.set_index("bucket")["odds"].reindex(names).to_numpy()
    theta = np.concatenate((start / 4, [-4.0]))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = np.bincount(sentence, theta[feature], n_sentences) + theta[-1]
        # Minus the log of the chance that no sentence is toxic.
        blame = np.maximum(np.bincount(doc, np.logaddexp(0, z), n_docs), 1e-9)
        slope = np.where(label == 1, -1 / np.expm1(np.minimum(blame, 500)), 1.0)
        by_sentence = slope[doc] / (1 + np.exp(-np.clip(z, -50, 50)))
        gradient = np.append(np.bincount(feature, by_sentence[sentence], len(names)) + 0.05 * theta[:-1], by_sentence.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights[names] = theta[:-1]
    return ToxicityModel(weights, float(theta[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """`documents` with `score` (0 to 1) and `offending`, the sentences that score at least `OFFENDING`.

    A sentence without telling n-grams scores 0; so does a null or empty text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model.weights)
    bias = model.bias

    @F.pandas_udf("score double, offending array<string>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        weights, blame, offending = shared.value, np.zeros(len(texts)), [[] for _ in range(len(texts))]
        for owners, parts in slices([None if t is None else t.encode("utf-8", "replace") for t in texts]):
            buckets, sentence, starts, ends = _sentences(parts)
            known = np.flatnonzero(weights[buckets])
            # An n-gram counts once per sentence.
            pairs = np.unique(sentence[known] << BUCKET_BITS | buckets[known])
            found, place = np.unique(pairs >> BUCKET_BITS, return_inverse=True)
            z = np.bincount(place, weights[pairs & ((1 << BUCKET_BITS) - 1)], len(found)) + bias
            owner = owners[np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), starts[found], side="right")]
            blame += np.bincount(owner, np.logaddexp(0, z), len(texts))
            joined = b"\n".join(parts) + b"\n" if (z >= 0).any() else b""
            for k in np.flatnonzero(z >= np.log(OFFENDING / (1 - OFFENDING))):
                offending[owner[k]].append(joined[starts[found[k]] : ends[found[k]]].decode("utf-8", "replace").strip())
        return pd.DataFrame({"score": -np.expm1(-blame), "offending": offending})

    found = documents.withColumn("_toxicity", predict("text"))
    return found.withColumns({"score": F.col("_toxicity.score"), "offending": F.col("_toxicity.offending")}).drop("_toxicity")
