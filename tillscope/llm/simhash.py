"""SimHash fingerprints of word shingles."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
#: Shingles whose bits are counted at once, which bounds memory for very long texts.
AT_ONCE = 65_536


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash: a bit is 1 if more than half of the shingles' hashes have it.

    Words are runs of characters other than ASCII white space, with A to Z in
    lower case; a text of fewer words than a shingle is one shingle, and a
    text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    pairs = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True))
    counts = np.zeros(64, np.int64)
    for k in range(0, len(pairs), AT_ONCE):
        part = pairs[k : k + AT_ONCE]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in part), np.uint64, len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(pairs), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """:func:`fingerprint` as a column of signed 64-bit integers."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle_words)).astype("int64")

    return simhash(text)
