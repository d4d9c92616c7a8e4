"""Language identification with one Bloom filter for all languages, sliced by bits.

Every slot of the filter holds a bitmask of languages. An n-gram sets its languages' bits in a few slots; the
masks of its slots, and-ed, later name all languages that contain it. A text's n-grams are counted per language, less
the hits that a filter so full gives by chance, and the largest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.ngrams import lowered, packed, slices

NGRAM = 4
SLOT_BITS = 20
#: Odd factors that place an n-gram in its slots.
_FACTORS = (0x2C1B3C6D, 0x297A2D39, 0x5F356495)
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_TEXTS_AT_A_TIME = 256
_BLANKS = np.uint64(int.from_bytes(b" " * NGRAM))
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageFilter:
    languages: list[str]
    masks: np.ndarray
    #: Share of n-grams outside a language that its bits still accept.
    chance: np.ndarray


def _letter_ngrams(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams with everything but letters turned into blanks, and the part of each; all-blank ones are left out."""
    data, starts = lowered(parts)
    codes = packed(np.where(_LETTER[data], data, np.uint8(32)), NGRAM)
    useful = _LETTER[data]
    useful[1:] |= _LETTER[data[:-1]]
    useful[starts[1:] - 1] = False  # the newline between two parts
    useful &= codes != _BLANKS
    at = np.flatnonzero(useful)
    return codes[at], np.searchsorted(starts, at, side="right") - 1


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch.column(1).to_pylist(), dtype=object)
        for owners, parts in slices(batch.column(0).to_pylist()):
            codes, part = _letter_ngrams(parts)
            spoken = languages[owners]
            for language in set(spoken):
                found, counts = np.unique(codes[(spoken == language)[part]], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(counts)], names=["lang", "ngram", "n"]
                )


def fit_languages(labelled: DataFrame, max_documents: int = 20_000, min_count: int = 3, min_ratio: float = 0.2) -> LanguageFilter:
    """Learn the n-grams of each language from rows of `text` and `lang`; rows without either are left out.

    About `max_documents` rows, drawn by a hash of their text, are read. An n-gram counts as a language's own if it
    comes at least `min_count` times and no less than `min_ratio` as often as in the language that uses it most.
    At most 64 languages.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    total = labelled.count()
    if total > max_documents:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * max_documents / total))
    sample = labelled.select(F.col("text").cast("binary"), "lang")
    counts = sample.mapInArrow(_count_ngrams, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n")).cache()
    sizes = {r["lang"]: r["size"] for r in counts.groupBy("lang").agg(F.sum("n").alias("size")).collect()}
    languages = sorted(sizes)
    if len(languages) > 64:
        raise ValueError(f"{len(languages)} languages; at most 64 fit into a mask")
    bit, size = F.lit(0), F.lit(1)
    for k, language in enumerate(languages):
        bit = F.when(F.col("lang") == language, F.lit(1 << k if k < 63 else -(1 << 63)).cast("long")).otherwise(bit)
        size = F.when(F.col("lang") == language, F.lit(sizes[language])).otherwise(size)
    rates = counts.where(F.col("n") >= min_count).select("ngram", (F.col("n") / size).alias("rate"), bit.alias("bit"))
    known = rates.groupBy("ngram").agg(F.max("rate").alias("most"), F.collect_list(F.struct("rate", "bit")).alias("users"))
    own = known.select("ngram", F.explode("users").alias("user"), "most").where(F.col("user.rate") >= F.col("most") * min_ratio)
    slots = F.array(*(F.shiftright(F.pmod(F.col("ngram") * f, F.lit(1 << 32)), 32 - SLOT_BITS) for f in _FACTORS))
    filled = own.select(F.explode(slots).alias("slot"), "user.bit").groupBy("slot").agg(F.bit_or("bit").alias("mask")).toPandas()
    counts.unpersist()
    masks = np.zeros(1 << SLOT_BITS, np.uint64)
    masks[filled["slot"].to_numpy(np.int64)] = filled["mask"].to_numpy(np.int64).view(np.uint64)
    fill = np.array([((masks >> np.uint64(k)) & np.uint64(1)).mean() for k in range(len(languages))])
    return LanguageFilter(languages, masks, fill ** len(_FACTORS))


def _scores(texts: list[bytes | None], languages: int, masks: np.ndarray, chance: np.ndarray) -> np.ndarray:
    hits, totals = np.zeros((len(texts), languages)), np.zeros(len(texts))
    for owners, parts in slices(texts):
        codes, part = _letter_ngrams(parts)
        found = np.full(len(codes), ~np.uint64(0))
        for factor in _FACTORS:
            found &= masks[((codes * np.uint64(factor)) & np.uint64(0xFFFFFFFF)) >> np.uint64(32 - SLOT_BITS)]
        text = owners[part]
        totals += np.bincount(text, minlength=len(texts))
        for k in range(languages):
            hits[:, k] += np.bincount(text, ((found >> np.uint64(k)) & np.uint64(1)).astype(float), len(texts))
    return np.maximum(hits - totals[:, None] * chance, 0) / (1 - chance)


def identify_languages(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """`documents` with `lang_pred`, a learned language, and `score`, its share (0 to 1) of the evidence.

    A text that is null or has no letter is `und`, with score 0. One whose n-grams no language has
    seen gets the first language, with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model.masks)
    languages, chance = np.array(model.languages + [UNDETERMINED], dtype=object), model.chance

    def predicted(texts: list[str | None]) -> pa.StructArray:
        evidence = _scores([None if t is None else t.encode("utf-8", "replace") for t in texts], len(chance), shared.value, chance)
        has_letter = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        best = np.where(has_letter, evidence.argmax(1), len(chance)) if len(chance) else np.full(len(texts), 0)
        share = np.where(has_letter, evidence.max(1) / np.maximum(evidence.sum(1), 1e-9), 0.0) if len(chance) else np.zeros(len(texts))
        return pa.StructArray.from_arrays([pa.array(languages[best], pa.string()), pa.array(np.clip(share, 0, 1))], names=["lang_pred", "score"])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        parts = [predicted(texts.slice(at, _TEXTS_AT_A_TIME).to_pylist()) for at in range(0, max(1, len(texts)), _TEXTS_AT_A_TIME)]
        return pa.concat_arrays(parts)

    found = documents.withColumn("_language", predict("text"))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")
