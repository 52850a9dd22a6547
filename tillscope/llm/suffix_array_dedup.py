"""Removal of long byte strings that occur more than once, by suffix arrays.

The suffixes of a shard's contexts are sorted. For each suffix, the previous and
the next one in this order that start earlier in the corpus share its longest
earlier match, the longest previous factor. Factors of the given length mark
later copies; the places they were copied from are the first ones, which can
stay or go.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import others, packed, unpacked
from .repeated_windows import Windows, covered, repeated_spans, with_spans


def _ranks(text: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """Order of all suffixes by their first symbols, as equal numbers for equal ones, and how many symbols."""
    ranks, size = text.astype(np.int64) + 1, 1
    while 2 * size <= length:
        later = np.zeros_like(ranks)
        later[:-size] = ranks[size:]
        ranks = np.unique(ranks * (int(ranks.max()) + 1) + later, return_inverse=True)[1] + 1
        size *= 2
    return ranks, size


def _smaller_neighbours(starts: list[int]) -> tuple[list[int], list[int]]:
    """For each place in suffix order, the previous and next place with a smaller start (-1 if none)."""
    previous, following, open_places = [-1] * len(starts), [-1] * len(starts), []
    for place, start in enumerate(starts):
        while open_places and starts[open_places[-1]] > start:
            following[open_places.pop()] = place
        if open_places:
            previous[place] = open_places[-1]
        open_places.append(place)
    return previous, following


def factor_flags(texts: list[np.ndarray], length: int, keep_first: bool) -> list[np.ndarray]:
    """For every window of ``length`` symbols, whether it has an earlier copy (or, unless ``keep_first``, any)."""
    joined, sizes = np.concatenate(texts), [len(t) for t in texts]
    ranks, known = _ranks(joined, length)
    ends = np.cumsum(sizes)
    starts = np.concatenate([np.arange(e - n, e - length + 1) for e, n in zip(ends, sizes, strict=True)])
    # The first `length` symbols are two overlapping stretches whose ranks are known.
    one, two = ranks[starts], ranks[starts + length - known]
    order = np.lexsort((two, one))
    one, two, in_order = one[order], two[order], starts[order]
    flags = np.zeros(len(joined), bool)
    for places in map(np.array, _smaller_neighbours(in_order.tolist())):
        here = np.flatnonzero(places >= 0)
        source = places[here]
        copied = (one[here] == one[source]) & (two[here] == two[source])
        flags[in_order[here[copied]]] = True
        if not keep_first:
            flags[in_order[source[copied]]] = True
    return [flags[e - n : e - length + 1] for e, n in zip(ends, sizes, strict=True)]


def text_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; none if it is null."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def drop_repeated_strings(docs: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that occurs more than once.

    With ``keep_first``, the first occurrence stays: the one of the smallest
    doc_id and start. Strings lie within one text, may overlap, and are judged
    before anything is removed.

    Returns the columns of ``docs`` with ``kept`` (the remaining bytes, which
    may begin or end inside a character), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (removed runs); columns of these names are replaced. A null
    text is an empty one. Rows without a doc_id stay whole and are not compared.
    Rows that repeat a doc_id count as one document in several versions: what
    repeats in one is removed from all.
    """
    windows = Windows(text_bytes, length, length // 2)
    texts = docs.where("doc_id is not null and octet_length(text) >= " + str(length)).select("doc_id", "text")
    spans = repeated_spans(texts, windows, lambda own: factor_flags(own, length, keep_first), keep_first)

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for own, found in zip(map(text_bytes, text), spans, strict=True):
            gone = covered(found, len(own))
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((own[~gone].tobytes(), len(own), int(gone.sum()), runs))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    rest = others(docs, "doc_id", "text", "kept", "n_bytes", "n_removed", "n_spans")
    joined, found = with_spans(docs.select("doc_id", "text", packed(docs, rest)), spans)
    return joined.select("doc_id", "text", "rest", cut("text", found).alias("cut")).select(
        "doc_id", "text", *unpacked(rest), "cut.*"
    )
