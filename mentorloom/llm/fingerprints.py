"""Document fingerprints by one-permutation MinHash.

Every five-word shingle is hashed once; the top bits of the hash name one of
``BINS`` bins and each bin keeps its least hash. Empty bins copy a filled one,
each along an order of its own (optimal densification), and only the low
``BITS`` bits of each bin are stored. Two fingerprints agree by chance in
1 / 2**BITS of their bins, which ``likeness`` corrects for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentorloom.llm.texts import mix, shingles, text_slices

WIDTH = 5
BINS = 512
BITS = 4

_NONE = np.uint64(2**64 - 1)
#: Where each empty bin looks for a filled one: a row of bins in random order.
_DONORS = np.random.default_rng(7).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def bin_minima(texts: pa.Array) -> np.ndarray:
    """The least shingle hash of each row and bin; rows without words stay empty."""
    hashes, row = shingles(texts, WIDTH)
    least = np.full(len(texts) * BINS, _NONE)
    place = np.uint64(64 - BINS.bit_length() + 1)
    np.minimum.at(least, row * BINS + (hashes >> place).astype(np.int64),
                  hashes & ((np.uint64(1) << place) - np.uint64(1)))
    return least.reshape(len(texts), BINS)


def densified(least: np.ndarray) -> np.ndarray:
    """Fill the empty bins of every row that has a filled one."""
    out = least.copy()
    row, empty = np.nonzero((least == _NONE) & (least != _NONE).any(axis=1, keepdims=True))
    for turn in range(BINS):
        if not len(row):
            break
        got = least[row, _DONORS[empty, turn]]
        out[row, empty] = got
        left = got == _NONE
        row, empty = row[left], empty[left]
    return out


def fingerprints_of(texts: pa.Array) -> list[str]:
    """Fingerprints as hexadecimal text; '' for rows without words."""
    least = densified(bin_minima(texts))
    # Copied bins must not agree all at once by chance, so each bin scrambles its value.
    codes = mix(least + np.arange(BINS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    low = (codes[:, :, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    packed = np.packbits(low.astype(np.uint8).reshape(len(least), -1), axis=1)
    return [p.tobytes().hex() if some else "" for p, some in
            zip(packed, least[:, 0] != _NONE, strict=True)]


@F.arrow_udf(T.StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    out: list[str] = []
    for _, part in text_slices(texts):
        out += fingerprints_of(part)
    return pa.array(out, pa.string())


@F.arrow_udf(T.DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True):
        if x and y:
            differ = np.frombuffer(bytes.fromhex(x), np.uint8) ^ np.frombuffer(bytes.fromhex(y), np.uint8)
            same = 1 - np.unpackbits(differ).reshape(BINS, BITS).any(axis=1).mean()
            out.append(max(0.0, (same - 2.0**-BITS) / (1 - 2.0**-BITS)))
        else:
            out.append(float((x or "") == (y or "")))
    return pa.array(out, pa.float64())


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column. A null text counts as empty, and texts
    without words have the empty fingerprint; equal texts have equal ones."""
    return _fingerprint(F.col(text) if isinstance(text, str) else text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of common shingles (Jaccard, 0 to 1) of two fingerprints.
    Two empty fingerprints are alike (1), an empty and a filled one are not (0)."""
    return _likeness(*(F.col(x) if isinstance(x, str) else x for x in (a, b)))
