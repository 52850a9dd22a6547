"""Search of documents for passages of benchmark items.

SimHash fingerprints of item-sized windows of words are looked up among the
items' fingerprints. The 64 bits are cut into four blocks; fingerprints within
the radius agree in some block but for a quarter of the radius, so trying these
few errors in each block finds them all. The weighted similarity of the word
shingles decides. Documents stay where they are read: nothing is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

#: Items that are searched for in one pass over the documents, which bounds what is broadcast.
ITEMS_AT_ONCE = 20_000
#: Greatest distance of fingerprints. Texts of similarity 0.8 differ in 10 of 64 bits on average.
RADIUS = 19
FOUND = "doc_id long, item_id long, similarity double, first_word long, n_words long"

_BLOCKS = 4
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words in lower case; ASCII punctuation separates words like white space."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    length = min(length, len(words))
    n = len(words) - length + 1
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = (total ^ words[k : k + n]) * _MIX
        total ^= total >> np.uint64(29)
    return total


def _fingerprints(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the ``length`` shingles from each of ``starts``."""
    first = int(starts[0])
    bits = np.unpackbits(hashes[first : int(starts[-1]) + length].view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.vstack([np.zeros((1, 64), np.int32), bits.cumsum(0, dtype=np.int32)])
    ones = sums[starts - first + length] - sums[starts - first]
    return np.packbits(2 * ones > length, axis=1).view(np.uint64).ravel()


class ItemIndex:
    """Shingles and fingerprint blocks of a bounded number of items."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int):
        words = [word_hashes(text) for _, text in items]
        kept = [i for i, w in enumerate(words) if len(w)]
        self.ids = [items[i][0] for i in kept]
        self.sizes = np.array([len(words[i]) for i in kept], np.int64)
        shingles = [shingle_hashes(words[i], shingle_words) for i in kept]
        self.counts = [Counter(s.tolist()) for s in shingles]
        owner = np.repeat(np.arange(len(kept)), [len(s) for s in shingles])
        joined = np.concatenate([*shingles, np.zeros(0, np.uint64)])
        order = np.argsort(joined, kind="stable")
        self.shingles, self.shingle_sizes = joined[order], self.sizes[owner[order]] if len(kept) else owner
        #: Whether a shingle with these low bits exists: most words of most documents end here.
        self.mask = np.uint64((1 << max(16, 5 + len(joined).bit_length())) - 1)
        self.known = np.zeros(int(self.mask) + 1, bool)
        self.known[(joined & self.mask).astype(np.int64)] = True
        zero = np.zeros(1, np.int64)
        self.prints = np.array([_fingerprints(s, zero, len(s))[0] for s in shingles], np.uint64)
        blocks = self.prints.view(np.uint16).reshape(-1, _BLOCKS)
        self.order = np.argsort(blocks, axis=0, kind="stable")
        self.blocks = np.take_along_axis(blocks, self.order, 0)

    def near(self, prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
        """All pairs of a number in ``prints`` and an item within ``radius`` bits of each other."""
        errors = np.array(
            [sum(1 << b for b in bits) for n in range(radius // _BLOCKS + 1) for bits in combinations(range(16), n)],
            np.uint16,
        )
        for k, own in enumerate(prints):
            found: set[int] = set()
            for b, value in enumerate(np.array([own]).view(np.uint16)):
                tried = value ^ errors
                low = np.searchsorted(self.blocks[:, b], tried, "left")
                high = np.searchsorted(self.blocks[:, b], tried, "right")
                for i in np.nonzero(high > low)[0]:
                    found.update(self.order[low[i] : high[i], b].tolist())
            items = np.array(sorted(found), np.int64)
            for item in items[np.bitwise_count(self.prints[items] ^ own) <= radius]:
                yield k, int(item)

    def search(self, text: str | None, shingle_words: int, threshold: float, radius: int) -> Iterator[tuple]:
        """For each item with a similar window in ``text``: id, similarity, first word, words."""
        words = word_hashes(text)
        hashes = shingle_hashes(words, shingle_words)
        at = np.nonzero(self.known[(hashes & self.mask).astype(np.int64)])[0]
        if not len(at) or not len(self.ids):
            # Shingles of items shorter than a shingle are found by their own length below.
            at = at[:0]
        low, high = (np.searchsorted(self.shingles, hashes[at], side) for side in ("left", "right"))
        sizes = {int(n) for a, b in zip(low, high, strict=True) for n in self.shingle_sizes[a:b]}
        sizes |= {int(n) for n in self.sizes[self.sizes < shingle_words]}
        best: dict[int, tuple[float, int, int]] = {}
        for size in sorted(sizes):
            taken = min(size, len(words))
            own = hashes if size >= shingle_words else shingle_hashes(words, size)
            length = max(1, taken - shingle_words + 1)
            known = np.zeros(len(own) + 1, np.int64)
            same = self.shingles[self.shingle_sizes == size]
            known[1:] = np.isin(own, same).cumsum()
            # A window can only reach the threshold if so many of its shingles occur in items of its size.
            starts = np.arange(len(own) - length + 1)
            starts = starts[known[starts + length] - known[starts] >= threshold * length]
            for some in np.split(starts, np.nonzero(np.diff(starts) > size)[0] + 1):
                if not len(some):
                    continue
                for k, item in self.near(_fingerprints(own, some, length), radius):
                    window, counts = Counter(own[some[k] : some[k] + length].tolist()), self.counts[item]
                    shared = (window & counts).total()
                    similarity = shared / (window.total() + counts.total() - shared)
                    if similarity >= threshold and similarity > best.get(item, (0.0,))[0]:
                        best[item] = similarity, int(some[k]), taken
        for item, found in best.items():
            yield self.ids[item], *found


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8, radius: int = RADIUS
) -> DataFrame:
    """Pairs of a document and a benchmark item that it quotes.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. A document quotes an item if one of its windows of as many words
    as the item has (the whole text, if it is shorter) reaches ``threshold`` in
    the similarity of shingles: repeats shared, divided by repeats in either.
    Words are compared in lower case and without ASCII punctuation.

    Returns ``doc_id``, ``item_id``, and the ``similarity``, ``first_word`` and
    ``n_words`` of the best window, one row for each row of ``docs`` and of
    ``items`` that match. Null or blank texts quote nothing and are not quoted.
    Items are taken in blocks of ``ITEMS_AT_ONCE``, each with a pass of its own
    over the documents.
    """
    spark, texts, found = docs.sparkSession, docs.select("doc_id", "text"), []
    rows = ((row["item_id"], row["text"]) for row in items.select("item_id", "text").toLocalIterator())
    while block := list(islice(rows, ITEMS_AT_ONCE)):
        index = ItemIndex(block, shingle_words)

        def search(frames: Iterator[pd.DataFrame], index: ItemIndex = index) -> Iterator[pd.DataFrame]:
            for frame in frames:
                rows = [
                    (doc_id, *hit)
                    for doc_id, text in zip(frame["doc_id"].astype("Int64"), frame["text"], strict=True)
                    for hit in index.search(text, shingle_words, threshold, radius)
                ]
                columns = ["doc_id", "item_id", "similarity", "first_word", "n_words"]
                yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64", "item_id": "Int64"})

        found.append(texts.mapInPandas(search, FOUND))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], FOUND)
