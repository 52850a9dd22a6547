"""Removal of passages that occurred before, by suffix automata.

The automaton of a shard's reference passages reads the shard's documents and
knows after each word how long the passage is that ends there and where it ended
first. Windows that ended earlier are copies.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import others, packed, unpacked
from .repeated_windows import Windows, covered, repeated_spans, with_spans

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


class SuffixAutomaton:
    """All passages of a sequence. Each state has a longest length, a link to shorter ones and a first end."""

    def __init__(self) -> None:
        self.following: list[dict] = [{}]
        self.link, self.length, self.first_end = [-1], [0], [-1]
        self.last = 0

    def _state(self, following: dict, link: int, length: int, first_end: int) -> int:
        self.following.append(following)
        self.link.append(link)
        self.length.append(length)
        self.first_end.append(first_end)
        return len(self.link) - 1

    def extend(self, symbol: object, end: int) -> None:
        """Append ``symbol``, which ends at ``end``."""
        following, link, length = self.following, self.link, self.length
        state, self.last = self.last, self._state({}, 0, length[self.last] + 1, end)
        while state >= 0 and symbol not in following[state]:
            following[state][symbol] = self.last
            state = link[state]
        if state < 0:
            return
        target = following[state][symbol]
        if length[state] + 1 < length[target]:
            whole = target
            target = self._state(dict(following[whole]), link[whole], length[state] + 1, self.first_end[whole])
            link[whole] = target
            while state >= 0 and following[state].get(symbol) == whole:
                following[state][symbol] = target
                state = link[state]
        link[self.last] = target

    def first_ends(self, symbols: list, window: int) -> list[int]:
        """Where each window of ``symbols`` ended first in the sequence; -1 if it does not occur."""
        state, matched, found = 0, 0, []
        for symbol in symbols:
            while state and symbol not in self.following[state]:
                state = self.link[state]
                matched = self.length[state]
            if symbol in self.following[state]:
                state, matched = self.following[state][symbol], matched + 1
            while self.length[self.link[state]] >= window if state else False:
                state = self.link[state]
                matched = self.length[state]
            found.append(self.first_end[state] if matched >= window else -1)
        return found[window - 1 :]


def copied_flags(texts: list[np.ndarray], window: int) -> list[np.ndarray]:
    """For every window of the texts, in their order, whether it has an earlier copy."""
    automaton, end, ends = SuffixAutomaton(), 0, []
    words = [text.tolist() for text in texts]
    for k, own in enumerate(words):
        ends.append(end)
        for word in own:
            automaton.extend(word, end)
            end += 1
        automaton.extend((k,), end)  # a mark of its own: no passage goes on in the next text
        end += 1
    flags = []
    for own, first in zip(words, ends, strict=True):
        found = np.array(automaton.first_ends(own, window), np.int64)
        flags.append((found >= 0) & (found < first + window - 1 + np.arange(len(found))))
    return flags


def word_symbols(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, unchanged."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def drop_copied_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by ``window`` words in a row that occurred before.

    Before means in a smaller doc_id, or earlier in the same text. Words are
    runs of characters other than ASCII white space. Windows are judged before
    anything is removed.

    Returns the columns of ``docs`` with ``text`` as the words that are left,
    joined by spaces, ``n_words`` (before) and ``n_removed``; columns of these
    names are replaced. A null text has no words. Rows without a doc_id lose
    nothing and are not compared. Rows that repeat a doc_id count as one
    document in several versions: what is copied in one is removed from all.
    """
    windows = Windows(word_symbols, window, max(1, window * 2 // 5))
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    spans = repeated_spans(texts, windows, lambda own: copied_flags(own, window), keep_first=True)

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for own, found in zip(text, spans, strict=True):
            words = _WORD.findall(own or "")
            gone = covered(found, len(words))
            if gone.any():
                left = " ".join([word for word, out in zip(words, gone.tolist(), strict=True) if not out])
            else:
                left = " ".join(words)
            rows.append((left, len(words), int(gone.sum())))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    rest = others(docs, "doc_id", "text", "n_words", "n_removed")
    joined, found = with_spans(docs.select("doc_id", "text", packed(docs, rest)), spans)
    return joined.select("doc_id", "rest", cut("text", found).alias("cut")).select("doc_id", *unpacked(rest), "cut.*")
