"""Packing of documents into training sequences, similar documents together.

Documents are tokenised once. Each shard of them gets an inverted index with
BM25 weights, whose document frequencies cover the whole corpus. A seed document
asks the index for its nearest unused neighbours, which fill its window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from operator import add
from string import ascii_lowercase as LOWER
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .common import UPPER, keep_table

#: Tokens in a shard, which bounds the memory of a task.
SHARD_TOKENS = 1 << 21
#: Neighbours of a seed that are sorted at once; the next follow while its window has room.
NEIGHBOURS = 64
#: Bytes of text that are encoded at once, give or take one text.
ENCODED_BYTES = 1 << 25
#: Marks that are cut off the ends of words. No special token may end with one.
MARKS = ".,;:!?*#$&%\"')-"
#: Stands between words that are encoded as one text.
DIVIDER = " \x01 "
#: Bytes that byte-level tokenizers write as their own character, and the bytes of all their characters.
_SHOWN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_OF = {chr(b): b for b in _SHOWN} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - _SHOWN))}
K1, B = 1.2, 0.75
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def letter_coder(vocabulary: dict[str, int]) -> Callable[[list[str]], list[bytes]]:
    """A function from words of small letters, the last one of a to z, to their token ids.

    Tokens of ``vocabulary`` are bytes written as characters, those at the end of
    a word with ``</w>``. Here a capital stands for such a last letter: then the
    tokens are plain bytes, which tiktoken merges several times as fast.
    """
    ranks, closing = {}, np.zeros(max(vocabulary.values()) + 1, bool)
    for token, number in vocabulary.items():
        own = token.removesuffix("</w>")
        if any(c in UPPER or c not in BYTE_OF for c in own) or own != token and own[-1:] not in LOWER:
            continue
        closing[number] = own != token
        ranks[bytes(map(BYTE_OF.get, own if own == token else own[:-1] + own[-1].upper()))] = number
    merger = tiktoken.Encoding("letters", pat_str="[^ ]+", mergeable_ranks=ranks, special_tokens={})

    def code(words: list[str]) -> list[bytes]:
        ids = merger.encode_to_numpy(" ".join([w[:-1] + w[-1].upper() for w in words]), disallowed_special=())
        ends, coded = (4 * np.nonzero(closing[ids])[0] + 4).tolist(), ids.astype("<u4").tobytes()
        return [coded[a:b] for a, b in pairwise([0, *ends])]

    return code


def encoder(tokenizer_json: str, end_id: int) -> Callable[[pa.Array], pa.Array]:
    """A function from texts to their token ids, 32-bit little-endian, each closed by ``end_id``.

    It suits tokenizers that lower-case, drop white space, mark the ends of
    words and never merge across white space or from letters to marks. It is
    fastest for those whose vocabulary has every byte.
    Of the texts given at once, each distinct stem of a word is encoded once:
    the word with A to Z in lower case, without ``MARKS`` at its end.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    code_letters = letter_coder(vocabulary) if BYTE_OF.keys() <= vocabulary.keys() else None
    end = np.uint32(end_id).astype("<u4").tobytes()

    def tokenize(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode_stems(stems: set[str]) -> dict[str, bytes]:
        if not code_letters:
            return {stem: tokenize(stem).tobytes() for stem in stems}
        letters = [s for s in stems if s[-1] in LOWER and s.isalpha() and (s.isascii() or _is_plain(s))]
        known = dict(zip(letters, code_letters(letters), strict=True))
        others = list(stems.difference(letters))
        # As one text, they need no threads of the tokenizer's own. A stem that holds the divider gives too many parts.
        ids = tokenize(DIVIDER.join(["", *others, ""]))
        ends, coded = (4 * np.nonzero(ids == ids[0])[0]).tolist(), ids.tobytes()
        if len(ends) == len(others) + 1:
            return known | dict(zip(others, (coded[a + 4 : b] for a, b in pairwise(ends)), strict=True))
        return known | {stem: tokenize(stem).tobytes() for stem in others}

    def encode_words(words: pa.Array) -> list[bytes]:
        stems, marks = _strings(pc.utf8_rtrim(words, MARKS)), []
        for k, (word, stem) in enumerate(zip(_strings(words), stems, strict=True)):
            if not stem[-1:].lower()[-1:].isalpha():
                stems[k] = stem = word
            marks.append(word[len(stem) :])
        known = encode_stems({*stems, *marks}.difference([""])) | {"": b""}
        return list(map(add, map(known.get, stems), map(known.get, marks)))

    def encode(texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        distinct = words.flatten().dictionary_encode()
        coded = [*encode_words(distinct.dictionary), end]
        ids = pa.ListArray.from_arrays(
            np.cumsum([0, *(len(c) // 4 for c in coded)], dtype=np.int32), np.frombuffer(b"".join(coded), "<u4")
        )
        ends = words.value_lengths().to_numpy().cumsum()
        used = ids.take(pa.array(np.insert(distinct.indices.to_numpy(), ends, len(coded) - 1)))
        bounds = 4 * used.offsets.to_numpy()[np.append(0, ends + np.arange(1, len(ends) + 1))]
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(used.values.to_numpy())]
        )

    return encode


def _strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()  # several times as fast as to_pylist()


def _is_plain(word: str) -> bool:
    """Whether neither composing characters nor lower-casing would change the word."""
    return word.islower() and word == word.lower() and is_normalized("NFC", word)


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """``doc_id`` and the token ``ids`` (binary, 32-bit little-endian) of each row's text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json, end_id)
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            parts = np.nonzero(np.diff(sizes.cumsum() // ENCODED_BYTES))[0] + 1
            for a, b in pairwise([0, *parts.tolist(), len(sizes)]):
                own = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([own["doc_id"], encode(own["text"])], ["doc_id", "ids"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(run, "doc_id long, ids binary")


def term_statistics(tokens: DataFrame) -> tuple[dict[int, int], int, int]:
    """Documents holding each token id, documents, and tokens, over the whole corpus.

    At most one number for each id of the vocabulary reaches the driver.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, documents, total = np.zeros(1, np.int64), 0, 0
        for frame in frames:
            for ids in frame["ids"]:
                own = np.unique(np.frombuffer(ids, "<u4"))
                if own[-1] >= len(holding):
                    holding = np.pad(holding, (0, int(own[-1]) + 1))
                holding[own] += 1
                documents, total = documents + 1, total + len(ids) // 4
        terms = np.nonzero(holding)[0]
        yield pd.DataFrame({"term": np.r_[terms, -1, -2], "n": np.r_[holding[terms], documents, total]})

    counted = tokens.select("ids").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n"))
    numbers = dict(map(tuple, counted.collect()))
    return numbers, numbers.pop(-1, 0), numbers.pop(-2, 0)


class Bm25Index:
    """Inverted index of a shard: postings by term, with BM25 weights."""

    def __init__(self, texts: list[np.ndarray], idf: np.ndarray, mean_length: float):
        sizes = np.array([len(t) for t in texts], np.int64)
        pairs = np.concatenate(texts).astype(np.int64) * len(texts) + np.repeat(np.arange(len(texts)), sizes)
        pairs, counts = np.unique(pairs, return_counts=True)
        terms, self.docs = np.divmod(pairs, len(texts))
        scale = K1 * (1 - B + B * sizes[self.docs] / mean_length)
        self.weights = idf[terms] * counts * (K1 + 1) / (counts + scale)
        self.bounds = np.searchsorted(terms, np.arange(len(idf) + 1))
        self.scores = np.zeros(len(texts))

    def neighbours(self, text: np.ndarray, free: np.ndarray) -> Iterator[list[int]]:
        """The ``free`` documents that share terms with ``text``, highest score over all its terms first.

        They come a few at a time. Those that are still free then come again.
        """
        self.scores[:] = 0
        for term in np.unique(text).tolist():
            a, b = self.bounds[term], self.bounds[term + 1]
            self.scores[self.docs[a:b]] += self.weights[a:b]
        while True:
            self.scores[~free] = 0
            best = np.arange(len(free)) if len(free) <= NEIGHBOURS else np.argpartition(-self.scores, NEIGHBOURS)[:NEIGHBOURS]
            best = best[self.scores[best] > 0]
            if not len(best):
                return
            yield best[np.lexsort((best, -self.scores[best]))].tolist()


def windows(texts: list[np.ndarray], idf: np.ndarray, mean_length: float, window: int) -> Iterator[list[tuple]]:
    """Fill windows with pieces (text, start, length) of ``texts``; only the last is not full.

    A text of a window's length or more fills windows of its own. What is left
    of the texts are seeds, longest first, and neighbours. A neighbour that is
    too long for the last gap is cut, and its rest is the next seed.
    """
    starts = np.array([len(t) // window * window for t in texts], np.int64)
    for k, whole in enumerate(starts):
        for start in range(0, int(whole), window):
            yield [(k, start, window)]
    left = np.array([len(t) for t in texts], np.int64) - starts
    free = left > 0
    if not free.any():
        return
    index = Bm25Index([t[s:] for t, s in zip(texts, starts, strict=True)], idf, mean_length)
    longest = iter(np.argsort(-left, kind="stable").tolist())
    seed, pieces, room = None, [], window

    def take(k: int) -> None:
        nonlocal room
        length = min(int(left[k]), room)
        pieces.append((k, int(starts[k]), length))
        starts[k] += length
        left[k] -= length
        free[k] = left[k] > 0
        room -= length

    while free.any():
        if seed is None or not free[seed]:
            seed = next(k for k in longest if free[k])
        asked, cut = texts[seed][starts[seed] :], seed
        take(seed)
        if room:
            cut = None
            for near in index.neighbours(asked, free):
                for k in near:
                    if left[k] <= room:
                        take(k)
                cut = next((k for k in near if free[k]), None)
                if not room or cut is not None:
                    break
            if room and cut is not None:
                take(cut)
        seed = cut
        if not room:
            yield pieces
            pieces, room = [], window
    if pieces:
        yield pieces


def sequences(pieces: list[tuple], window: int) -> Iterator[list[tuple]]:
    """Cut a window that is not full at powers of two, as sequences of such lengths need no padding."""
    total = sum(length for *_, length in pieces)
    while total:
        size = room = total if total == window else 1 << (total.bit_length() - 1)
        own = []
        while room:
            k, start, length = pieces.pop(0)
            if length > room:
                pieces.insert(0, (k, start + room, length - room))
            own.append((k, start, min(length, room)))
            room -= own[-1][2]
        yield own
        total -= size


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, window: int = 4096) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``) into sequences of at most ``window`` tokens.

    ``tokenizer_json`` is the content of a tokenizer file. Each text's ids are
    followed by ``end_id``, so that a null or blank text has one token. Returns
    the pieces: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (binary, 32-bit little-endian), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Every token lies in exactly
    one piece. Each row of ``docs`` is a document of its own, whatever its
    doc_id. Sequences are full, or as long as a power of two.
    """
    tokens = keep_table(tokenize(docs, tokenizer_json, end_id), "tokens")
    holding, documents, total = term_statistics(tokens)
    idf = np.zeros(max(holding, default=0) + 1)
    for term, n in holding.items():
        idf[term] = np.log1p((documents - n + 0.5) / (n + 0.5))
    idf[end_id : end_id + 1] = 0  # every document has it, so it relates none
    mean_length = max(1.0, total / max(1, documents))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 33

        def shard(ids: list[int | None], texts: list[np.ndarray]) -> pd.DataFrame:
            nonlocal number
            rows = []
            for pieces in windows(texts, idf, mean_length, window):
                for own in sequences(pieces, window):
                    offset = 0
                    for k, start, length in own:
                        part = texts[k][start : start + length].tobytes()
                        rows.append((ids[k], start, length, part, len(texts[k]), number, offset))
                        offset += length
                    number += 1
            columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

        ids, texts, held = [], [], 0
        for frame in frames:
            for doc_id, coded in zip(frame["doc_id"].astype("Int64"), frame["ids"], strict=True):
                ids.append(doc_id)
                texts.append(np.frombuffer(coded, "<u4"))
                held += len(texts[-1])
                if held >= SHARD_TOKENS:
                    yield shard(ids, texts)
                    ids, texts, held = [], [], 0
        if texts:
            yield shard(ids, texts)

    return tokens.mapInPandas(pack, PIECES)
