"""Splitting texts into words, as UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)
# The same, with A-Z lower-cased.
LOWER_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else w for b, w in enumerate(WORD_BYTES)
)

_BASE = 0x9E3779B97F4A7C15
# Two different stretches of two letters, of a thousand bytes or more, can have
# the same polynomial whatever its base; from this length on bytes are hashed one by one.
LONG_STRETCH = 512


def lower_words(text: bytes) -> list[bytes]:
    """The words of a text, A-Z lower-cased."""
    return text.translate(LOWER_WORD_BYTES).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of a text start and end."""
    inside = np.frombuffer(text.translate(WORD_BYTES), dtype=np.uint8) != 0x20
    edges = np.diff(np.concatenate(([False], inside, [False])).astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def stretch_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes many stretches ``[start, end)`` of one byte array at once.

    A hash is a polynomial in the bytes.  One running sum over the array gives
    all of them: the sum over a stretch, divided by the power at its start
    (powers of an odd base have inverses modulo 2**64).  The few stretches of
    ``LONG_STRETCH`` bytes or more are hashed by themselves.
    """

    def powers(base: int) -> np.ndarray:
        out = np.full(len(data), np.uint64(base))
        out[:1] = 1
        return np.multiply.accumulate(out, out=out)

    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers(_BASE) * (data + np.uint64(1)), out=sums[1:])
    inverse = powers(pow(_BASE, -1, 1 << 64))

    def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
        for i in np.flatnonzero(ends - starts >= LONG_STRETCH).tolist():
            out[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes())
        return out

    return hashes


def split_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts joined and lower-cased, where words start and end in them, and words per text."""
    joined = b" ".join(texts).translate(LOWER_WORD_BYTES)
    starts, ends = word_spans(joined)
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.frombuffer(joined, dtype=np.uint8), starts, ends, np.diff(np.searchsorted(starts, offsets))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words of ``texts``, and the number of words per text."""
    data, starts, ends, counts = split_words(texts)
    return stretch_hasher(data)(starts, ends), counts
