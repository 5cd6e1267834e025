"""Word shingles of many texts at once, on NumPy arrays.

A word is a run of bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``,
with A-Z in lower case.  A shingle is ``size`` words in a row; a text with
fewer words is one shingle as a whole, and a text without words has none.
Shingles are named by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed together up to this many bytes; a longer text is hashed alone.
BLOCK_BYTES = 1 << 18

_ODD = 0x9E3779B97F4A7C15
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


BYTE_VALUES = mix(_LOWER.astype(np.uint64) + np.uint64(_ODD))
#: Values that tell upper from lower case.
CASED_VALUES = mix(np.arange(256, dtype=np.uint64) + np.uint64(_ODD))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base and of its inverse, modulo 2**64."""
    size = max(BLOCK_BYTES * 2, 1 << (n - 1).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        out = []
        for base in (_ODD, pow(_ODD, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            out.append(np.cumprod(steps, dtype=np.uint64))
        _POWERS[size] = tuple(out)
    up, down = _POWERS[size]
    return up[:n], down[:n]


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """64-bit hashes of the byte runs ``data[start:end]``; by default, A-Z count as lower case."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an Arrow text column into blocks: first row, end row, bytes, and where each text starts (and the last ends).

    NULL counts as an empty text.
    """
    texts = texts.cast(pa.large_string()).fill_null("") if texts.null_count else texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1)
        yield first, end, data[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


def find_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in a block, and how many words come before each text (and after the last)."""
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[at[:-1][at[:-1] < len(data)]] = inside[at[:-1][at[:-1] < len(data)]]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    last = at[1:][at[1:] > 0] - 1
    stops[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, at)


def join_words(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` words in a row; all of them as one if there are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    joined = words[:n].copy()
    for i in range(1, size):
        joined *= np.uint64(_ODD)
        joined += words[i : i + n]
    return mix(joined + np.uint64(size))


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, data, at in text_blocks(texts):
        starts, ends, counts = find_words(data, at)
        words = hash_runs(data, starts, ends)
        for a, b in zip(counts[:-1], counts[1:]):
            found = np.sort(join_words(words[a:b], size))
            yield found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) > 1 else found
