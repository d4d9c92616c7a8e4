"""Byte n-grams of many texts at once, in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes looked at together; longer texts are cut at a blank, so memory does not grow with them.
SLICE_BYTES = 1 << 18
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def slices(texts: Sequence[bytes | None]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """The texts in portions of about `SLICE_BYTES`: the index of each part's text, and the parts."""
    owners, parts, total = [], [], 0
    for owner, text in enumerate(texts):
        at = 0
        while text and at < len(text):
            end = len(text)
            if end - at > SLICE_BYTES:
                end = text.rfind(b" ", at + 1, at + SLICE_BYTES) + 1 or at + SLICE_BYTES
            owners.append(owner)
            parts.append(text[at:end])
            total += end - at
            at = end
            if total >= SLICE_BYTES:
                yield np.array(owners), parts
                owners, parts, total = [], [], 0
    if parts:
        yield np.array(owners), parts


def lowered(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The parts' bytes in one array, a newline after each, and where each starts. Latin letters turn to lower case in place."""
    data = _LOWER[np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)]
    # Accented capitals take two bytes, 0xC3 and one that is 32 less than that of the small letter.
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
    data[1:][capital] += 32
    return data, np.cumsum([0] + [len(p) + 1 for p in parts])


def packed(data: np.ndarray, n: int) -> np.ndarray:
    """The n-gram at each position as one integer, for n up to 8; those at the end are filled up with zeros."""
    codes = np.zeros(len(data), np.uint64)
    for k in range(n):
        codes[: len(data) - k] |= data[k:].astype(np.uint64) << np.uint64(8 * k)
    return codes
