"""Short digests of texts that stay alike when the texts do.

Byte triplets from a sliding window are hashed into buckets and counted. The digest states each bucket's quartile
among the counts (two bits) and the text's length on a logarithmic scale. Texts that share most of their passages
have most quartiles in common; a bounded difference score compares two digests.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType

BUCKETS = 256
#: Byte places of the triplets within a window of five bytes.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 1, 4), (0, 2, 4), (0, 3, 4))
_PIECE = 1 << 20


def triplet_counts(data: bytes) -> np.ndarray:
    """How many of the text's triplets fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    shift = np.uint32(32 - int(BUCKETS).bit_length() + 1)
    # Long texts are counted piece by piece, each with the four bytes that complete its last window.
    for start in range(0, len(data), _PIECE):
        octets = np.frombuffer(data[start : start + _PIECE + 4] + b"\0" * (4 if start + _PIECE >= len(data) else 0), np.uint8).astype(np.uint32)
        n = len(octets) - 4
        for salt, (a, b, c) in enumerate(TRIPLETS, 1):
            mixed = octets[a : a + n] | octets[b : b + n] << np.uint32(8) | octets[c : c + n] << np.uint32(16) | np.uint32(salt << 24)
            counts += np.bincount((mixed * np.uint32(0x9E3779B1)) >> shift, minlength=BUCKETS)
    return counts


def digest(text: str | None) -> str:
    """The digest as hexadecimal text: two digits for the length, then the buckets' quartiles. Null counts as empty."""
    data = (text or "").encode()
    counts = triplet_counts(data)
    at = [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]
    bounds = np.partition(counts, at)[at]
    quartiles = (counts[:, None] > bounds).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    body = quartiles[:, 0] << 6 | quartiles[:, 1] << 4 | quartiles[:, 2] << 2 | quartiles[:, 3]
    size = min(255, int(np.log1p(len(data)) * 8))
    return f"{size:02x}{body.tobytes().hex()}"


def difference(a: str, b: str) -> float:
    """From 0 (equal digests) to 1: the buckets' mean difference in quartiles, opposite ends counting double, plus length."""
    x, y = (np.frombuffer(bytes.fromhex(d), np.uint8) for d in (a, b))
    steps = np.abs(_quartiles(x[1:]) - _quartiles(y[1:]))
    body = (steps + 3 * (steps == 3)).mean()
    length = min(abs(int(x[0]) - int(y[0])), 32) / 32
    return float(min(1.0, body / UNRELATED + length / 4))


#: Mean difference between the quartiles of two texts with nothing in common.
UNRELATED = 1.625


def _quartiles(body: np.ndarray) -> np.ndarray:
    return np.stack([body >> 6, body >> 4 & 3, body >> 2 & 3, body & 3]).astype(np.int8)


@pandas_udf(StringType())
def text_digest(text: pd.Series) -> pd.Series:
    """The digest of each text; equal texts have equal digests, null and empty ones the digest of an empty text."""
    return text.map(digest, na_action=None)


@pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How alike two digests are: 1 for equal ones, near 0 for unrelated texts; null if either is null."""
    return pd.Series([None if x is None or y is None else 1 - difference(x, y) for x, y in zip(a, b, strict=True)], dtype=float)
