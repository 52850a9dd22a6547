"""Near-duplicate documents by SimHash, found through Golay-code fuzzy hashing.

The binary Golay code has 4,096 codewords of 23 bits, and every 23-bit word is
within 3 bits of exactly one. A 64-bit fingerprint is cut into three segments.
If two fingerprints differ in at most 3 bits, at least two of their segments
differ in at most one bit each. For such a segment, the codeword nearest to one
word is within 4 bits of the other. So each fingerprint is filed once under the
nearest codewords of each pair of segments and looked up under all codewords
within 4 bits (one or six a segment): an equi-join that misses no link. The
distance itself decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import keep_table
from .components import connected_components
from .simhash import fingerprints

MAX_DISTANCE = 3
#: Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0xC75
#: First bit and width of the segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words on division by the generator; 0 for codewords."""
    words = words.astype(np.int64)
    for bit in range(22, 10, -1):
        words = words ^ ((words >> bit & 1) * (GENERATOR << (bit - 11)))
    return words


def _patterns() -> np.ndarray:
    """For each syndrome, the errors of up to 4 bits that lead to it, lightest first; -1 fills up."""
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, int)
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)])
        for syndrome, error in zip(_syndromes(errors).tolist(), errors.tolist(), strict=True):
            table[syndrome, used[syndrome]] = error
            used[syndrome] += 1
    return table


def _codewords(fingerprint: np.ndarray, patterns: np.ndarray) -> list[np.ndarray]:
    """For each segment, the 12-bit numbers of the codewords near it, -1 where there are fewer."""
    found = []
    for first, width in SEGMENTS:
        words = (fingerprint.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1)
        errors = patterns[_syndromes(words)]
        found.append(np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11))
    return found


def _keys(nodes: DataFrame, every: bool) -> DataFrame:
    """File each node under its nearest codewords, or with ``every`` under all near ones."""
    patterns = _patterns()[:, : 6 if every else 1]

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            near = _codewords(frame["fingerprint"].to_numpy(), patterns)
            for pair, (i, j) in enumerate(combinations(range(3), 2)):
                a, b = near[i][:, :, None], near[j][:, None, :]
                keys = np.where((a < 0) | (b < 0), -1, pair << 24 | a << 12 | b).reshape(len(frame), -1)
                row, column = np.nonzero(keys >= 0)
                yield frame.iloc[row].assign(key=keys[row, column])

    return nodes.mapInPandas(file, "node long, fingerprint long, key long")


def _links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Pairs of nodes whose fingerprints differ in at most ``max_distance`` bits.

    A node has up to 108 keys, but Spark judges the size of the keys by that of
    the nodes. The merge join keeps it from broadcasting them all.
    """
    filed = _keys(nodes, every=False).hint("merge").alias("a")
    looked_up = _keys(nodes, every=True).hint("merge").alias("b")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_distance
    links = filed.join(looked_up, (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node")) & near)
    return links.select("a.node", "b.node")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``fingerprint``
    (long) and ``component_id``, the smallest doc_id that can be reached, for
    every row. Null and blank texts have fingerprint 0 and link like any other.
    Rows without a doc_id link nothing and have a null component. Copies share
    one node, so a large group of them makes no pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    prints = keep_table(
        docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints"
    )
    nodes = keep_table(
        prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        .select("node", "fingerprint"),
        "fingerprint-nodes",
    )
    components = connected_components(_links(nodes, max_distance))
    groups = keep_table(
        nodes.join(components, "node", "left").select(
            "fingerprint", F.coalesce("component", "node").alias("component_id")
        ),
        "fingerprint-groups",
    )
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )
