"""FarmHash Fingerprint64 for user-id based experiment assignment.

Spark has no built-in FarmHash, and the one shipped inside Guava is an instance
method that ``java_method`` cannot reach.  The algorithm below is the public
FarmHash "na" 64-bit fingerprint (the variant Guava exposes as
``farmHashFingerprint64``), evaluated on the UTF-8 bytes of a string.  It runs
inside an Arrow-batched pandas UDF on NumPy arrays: all ids of one length are
hashed together, and unsigned 64-bit arithmetic wraps as the algorithm asks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# FarmHash mixing constants k0, k1 and k2.
_K0 = 0xC3A5C85C97CB3127
_K1 = 0xB492B66FBE98F273
_K2 = 0x9AE16A3B2F90404F


def _f64(b: np.ndarray, i: int) -> np.ndarray:
    """The 8 bytes from ``i`` on of every row, as little-endian numbers."""
    return np.ascontiguousarray(b[:, i : i + 8]).view("<u8")[:, 0]


def _f32(b: np.ndarray, i: int) -> np.ndarray:
    return np.ascontiguousarray(b[:, i : i + 4]).view("<u4")[:, 0].astype(np.uint64)


def _rot(v: np.ndarray, s: int) -> np.ndarray:
    return (v >> s) | (v << (64 - s))


def _shift_mix(v: np.ndarray) -> np.ndarray:
    return v ^ (v >> 47)


def _len16(u: np.ndarray, v: np.ndarray, mul) -> np.ndarray:
    a = _shift_mix((u ^ v) * mul)
    return _shift_mix((v ^ a) * mul) * mul


def _len0to16(b: np.ndarray, n: int) -> np.ndarray:
    mul = _K2 + n * 2
    if n >= 8:
        a, last = _f64(b, 0) + _K2, _f64(b, n - 8)
        return _len16(_rot(last, 37) * mul + a, (_rot(a, 25) + last) * mul, mul)
    if n >= 4:
        return _len16((_f32(b, 0) << 3) + n, _f32(b, n - 4), mul)
    if n > 0:
        first, middle, last = (b[:, i].astype(np.uint64) for i in (0, n >> 1, n - 1))
        return _shift_mix((first + (middle << 8)) * _K2 ^ ((last << 2) + n) * _K0) * _K2
    return np.full(len(b), _K2, np.uint64)


def _len17to32(b: np.ndarray, n: int) -> np.ndarray:
    mul = _K2 + n * 2
    a, second = _f64(b, 0) * _K1, _f64(b, 8)
    c, d = _f64(b, n - 8) * mul, _f64(b, n - 16) * _K2
    return _len16(_rot(a + second, 43) + _rot(c, 30) + d, a + _rot(second + _K2, 18) + c, mul)


def _len33to64(b: np.ndarray, n: int) -> np.ndarray:
    mul = _K2 + n * 2
    a, second = _f64(b, 0) * _K2, _f64(b, 8)
    c, d = _f64(b, n - 8) * mul, _f64(b, n - 16) * _K2
    y = _rot(a + second, 43) + _rot(c, 30) + d
    z = _len16(y, a + _rot(second + _K2, 18) + c, mul)
    e, f = _f64(b, 16) * mul, _f64(b, 24)
    g, h = (y + _f64(b, n - 32)) * mul, (z + _f64(b, n - 24)) * mul
    return _len16(_rot(e + f, 43) + _rot(g, 30) + h, e + _rot(f + a, 18) + g, mul)


def _weak32(b: np.ndarray, i: int, a: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w, x, y, z = (_f64(b, i + k) for k in (0, 8, 16, 24))
    a = a + w
    second = _rot(second + a + z, 21) + _rot(a + x + y, 44)
    return a + x + y + z, second + a


def _len_over64(b: np.ndarray, n: int) -> np.ndarray:
    seed = np.full(len(b), 81, np.uint64)
    y = seed * _K1 + 113
    z = _shift_mix(y * _K2 + 113) * _K2
    x = seed * _K2 + _f64(b, 0)
    v0 = v1 = w0 = w1 = np.zeros(len(b), np.uint64)

    def block(s, mul, factor):
        """Mix in the 64 bytes from ``s`` on."""
        nonlocal x, y, z, v0, v1, w0, w1
        x = _rot(x + y + v0 + _f64(b, s + 8), 37) * mul ^ w1 * factor
        y = _rot(y + v1 + _f64(b, s + 48), 42) * mul + v0 * factor + _f64(b, s + 40)
        z = _rot(z + w0, 33) * mul
        v0, v1 = _weak32(b, s, v1 * mul, x + w0)
        w0, w1 = _weak32(b, s + 32, z + w1, y + _f64(b, s + 16))
        z, x = x, z

    tail = (n - 1) & 63
    for s in range(0, n - 1 - tail, 64):
        block(s, _K1, 1)
    mul = ((z & 0xFF) << 1) + _K1
    w0 = w0 + tail
    v0 = v0 + w0
    w0 = w0 + v0
    # The last 64 bytes, which may overlap the block before.
    block(n - 64, mul, 9)
    return _len16(_len16(v0, w0, mul) + _shift_mix(y) * _K0 + z, _len16(v1, w1, mul) + x, mul)


def fingerprints64(texts: list[bytes]) -> np.ndarray:
    """Signed 64-bit FarmHash fingerprints of byte strings."""
    return prefixed_fingerprints(b"", texts)


def prefixed_fingerprints(prefix: bytes, texts: list[bytes]) -> np.ndarray:
    """Fingerprints of ``prefix + text`` for byte strings."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    out = np.zeros(len(texts), np.uint64)
    for size in np.unique(sizes).tolist():
        rows, n = np.flatnonzero(sizes == size), size + len(prefix)
        b = np.empty((len(rows), n), np.uint8)
        b[:, : len(prefix)] = np.frombuffer(prefix, np.uint8)
        b[:, len(prefix) :] = np.frombuffer(b"".join([texts[i] for i in rows]), np.uint8).reshape(len(rows), size)
        out[rows] = (_len0to16 if n <= 16 else _len17to32 if n <= 32 else _len33to64 if n <= 64 else _len_over64)(b, n)
    return out.view(np.int64)


def fingerprint64_text(text: str) -> int:
    """Fingerprint of the UTF-8 bytes of ``text``."""
    return int(fingerprints64([text.encode("utf-8")])[0])


@F.pandas_udf(LongType())
def _farm_fingerprint_udf(ids: pd.Series) -> pd.Series:
    # Each distinct id of the batch is hashed once; NULL has the code -1.
    codes, distinct = pd.factorize(ids)
    hashes = np.append(fingerprints64([u.encode("utf-8") for u in distinct]), 0)
    return pd.Series(pd.arrays.IntegerArray(hashes[codes], codes < 0))


def farm_fingerprint(col: Column | str) -> Column:
    """Column of signed FarmHash Fingerprint64 values of a string column (NULL stays NULL)."""
    return _farm_fingerprint_udf(F.col(col) if isinstance(col, str) else col)
