"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space and 0x09-0x0D; A-Z count as a-z. Two different words (or
shingles) share a hash with a chance of about 2^-60, so equality of hashes stands for equality of
words throughout this package.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Bytes hashed at a time; longer texts are cut between words, so memory does not grow with them.
SLICE_BYTES = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, 2 * SLICE_BYTES), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if length <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table


def word_hashes(texts: Sequence[bytes | str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and bounds: text i has words bounds[i]:bounds[i + 1].

    A missing text has no words.
    """
    raw = [t.encode("utf-8", "replace") if isinstance(t, str) else t or b"" for t in texts]
    text_starts = np.cumsum([0] + [len(t) + 1 for t in raw])
    data = np.frombuffer(b"\n".join(raw) + b"\n", dtype=np.uint8)
    hashes, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data) and not _IS_SPACE[data[end - 1]]:
            end += 1
        part = data[at:end]
        # A blank before the slice and the one at its end make every word start and stop inside.
        edge = np.diff(np.concatenate(([True], _IS_SPACE[part], [True])).view(np.int8))
        first, last = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _power_table(_MULTIPLIER, len(part))[: len(part)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * _power_table(_INVERSE, len(part))[first]))
        starts.append(first + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), text_starts)


def shingle_sets(texts: Sequence[bytes | str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of `width` words of each text.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    words, bounds = word_hashes(texts)
    joined = np.zeros(len(words), np.uint64)
    for k in range(min(width, len(words))):
        joined[: len(words) - k] = mix(joined[: len(words) - k] * np.uint64(31) + words[k:])
    sets = []
    for start, stop in zip(bounds[:-1], bounds[1:]):
        if stop - start >= width:
            sets.append(np.unique(joined[start : stop - width + 1]))
        else:
            whole = np.zeros(min(1, stop - start), np.uint64)
            for word in words[start:stop]:
                whole = mix(whole * np.uint64(31) + word)
            sets.append(whole)
    return sets
