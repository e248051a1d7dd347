"""Words of a text as bytes, and hashes of runs of words."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

SEED = 42


def byte_table(words: bytes) -> bytes:
    """A table for ``bytes.translate``: A-Z become a-z, and all but ``words`` and bytes of non-ASCII characters become spaces."""
    lower = bytes(range(256)).lower()
    return bytes(b if b in words or b >= 0x80 else 0x20 for b in lower)


#: Letters and digits make words.
ALPHANUMERIC = byte_table(b"0123456789abcdefghijklmnopqrstuvwxyz")
#: Everything but white space makes words.
NOT_SPACE = byte_table(bytes(b for b in range(128) if b != 0x20 and not 0x09 <= b <= 0x0D))


def words_of(text: str | None, table: bytes) -> list[bytes]:
    return (text or "").encode().translate(table).split()


def shingle_hashes(words: list[bytes], k: int) -> np.ndarray:
    """XXH64 of each run of ``k`` words joined by spaces; none if there are fewer words."""
    if len(words) < k:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[: len(words) - k].tolist()]
    ends = (ends[k - 1 :] - 1).tolist()
    return np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)], np.uint64)
