"""Ranked search for texts by their terms, over an index of the whole corpus.

The index of a shard is a grid with a row for each term and a column for each
document. A cell holds the impact of the term on the document. The grid is kept
as a quadtree without its empty parts, each of whose nodes knows the highest
impact below it. A search follows the rows of its terms down the tree together:
what the nodes of a range of documents promise, times the terms' weights, is the
most that a document in it can score, so ranges are opened best first until none
can reach the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import joined_bytes, keep_table

#: Words in a shard, give or take one document, which bounds the memory of a task.
SHARD_WORDS = 1 << 21
#: Items that are searched for in one pass over the index, and that go through the driver at once.
ITEMS = 10_000
#: Ranges of documents that are opened at once.
OPENED = 256
#: Impacts of inner nodes are rounded up to a multiple of this, so that they fit in a byte.
ROUNDING = 4096

#: Bytes of terms, A to Z in lower case; 0 for all others.
TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 0 for b in range(256)], np.uint8)
_ONES = np.array([n.bit_count() for n in range(16)], np.uint8)

INDEX_TYPES = pa.schema(
    [(n, pa.binary()) for n in ("doc_ids", "terms", "holding", "kids", "highest", "impacts")] + [("height", pa.int32())]
)
INDEX = ", ".join(f"{f.name} {'int' if f.name == 'height' else 'binary'}" for f in INDEX_TYPES)

#: Scores, highest first, and their doc_ids.
Best = tuple[np.ndarray, np.ndarray]
HITS = "item_id long, doc_id long, score long"


def find_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all terms, the length of each term, and the number of the text that it is in."""
    ends, data = joined_bytes(texts)
    own = TERM_BYTES[data]
    inside = own != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = ends[(ends > 0) & (ends < len(own))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return own[inside], np.flatnonzero(last) + 1 - starts, np.searchsorted(ends, starts, "right") - 1


def terms_of(text: str | None) -> set[bytes]:
    """The distinct terms of a text: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    own, lengths, _ = find_terms(pa.array([text], pa.string()))
    ends = np.cumsum(lengths).tolist()
    return {own[end - n : end].tobytes() for end, n in zip(ends, lengths.tolist(), strict=True)}


def _spread(numbers: np.ndarray) -> np.ndarray:
    """The bits of 32-bit ``numbers`` with a gap before each."""
    numbers = numbers.astype(np.uint64)
    for shift, mask in [
        (16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555),
    ]:
        numbers = (numbers | numbers << np.uint64(shift)) & np.uint64(mask)
    return numbers


def build_tree(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> tuple[int, *tuple[np.ndarray, ...]]:
    """Height of the tree, filled quarters and highest impact of its nodes from the top down, and the cells' impacts.

    Quarters are bits: the lower two for the first half of the rows, of these the
    lowest for the first half of the columns.
    """
    height = max(1, int(max(rows.max(), columns.max())).bit_length())
    cells = _spread(rows) << np.uint64(1) | _spread(columns)
    order = np.argsort(cells)
    cells, highest = cells[order], impacts[order]
    found, layers = highest, []
    for _ in range(height):
        parents = cells >> np.uint64(2)
        starts = np.append(0, np.flatnonzero(parents[1:] != parents[:-1]) + 1)
        filled = np.bitwise_or.reduceat(np.uint8(1) << (cells & np.uint64(3)).astype(np.uint8), starts)
        highest = np.maximum.reduceat(highest, starts)
        cells = parents[starts]
        layers.append((filled, -(-highest // ROUNDING)))
    kids, tops = (np.concatenate(part[::-1]).astype(np.uint8) for part in zip(*layers, strict=True))
    return height, kids, tops, found.astype("<u4")


def index_shard(doc_ids: np.ndarray, found: list[tuple], documents: int, words: int) -> pa.RecordBatch:
    """The index of a shard's terms, one row; ``documents`` and ``words`` are those of the corpus."""
    data, lengths, owners = (np.concatenate(part) for part in zip(*found, strict=True))
    ends = pa.py_buffer(np.append(0, np.cumsum(lengths)))
    every = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, ends, pa.py_buffer(data)])
    coded = every.dictionary_encode()
    size = len(coded.dictionary)
    pairs, times = np.unique(owners * size + coded.indices.to_numpy(), return_counts=True)
    columns, terms = np.divmod(pairs, size)
    # Frequent terms first, which leaves the rest of the grid nearly empty.
    holding = np.bincount(terms, minlength=size)
    order = np.argsort(-holding, kind="stable")
    rows = np.empty_like(order)
    rows[order] = np.arange(size)
    length = 50 + 50 * np.bincount(owners, minlength=len(doc_ids)) * documents // words
    impacts = 10**9 * times // (1000 * times + 20 * length[columns])
    height, *tree = build_tree(rows[terms], columns, impacts)
    names = b" ".join(coded.dictionary.take(pa.array(order)).to_pylist())
    own = [doc_ids.astype("<i8").tobytes(), names, holding[order].astype("<u4").tobytes(), *map(np.ndarray.tobytes, tree), height]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(own, INDEX_TYPES.types, strict=True)], schema=INDEX_TYPES)


class TermGrid:
    """The tree of a shard, for searches."""

    def __init__(self, row: object):
        self.height = row.height
        self.doc_ids = np.frombuffer(row.doc_ids, "<i8")
        kids, impacts = np.frombuffer(row.kids, np.uint8), np.frombuffer(row.impacts, "<u4")
        # The last entry, number -1, stands for all empty parts.
        self.kids = np.append(kids, np.uint8(0))
        self.first_kid = np.append(1, 1 + np.cumsum(_ONES[kids], dtype=np.int64))
        self.highest = np.concatenate([np.frombuffer(row.highest, np.uint8) * np.int64(ROUNDING), impacts, [0]])

    def search(self, rows: np.ndarray, weights: np.ndarray, best: Best, k: int) -> Best:
        """The ``k`` best scores and their doc_ids, of this shard and of ``best``, the results so far."""
        level, column = np.array([self.height]), np.array([0])
        nodes = np.zeros((1, len(rows)), np.int64)
        promised = np.array([np.iinfo(np.int64).max])
        while len(promised):
            least = best[0][-1] if len(best[0]) == k else 1
            worth = np.flatnonzero(promised >= least)  # one that equals the last result may have a smaller doc_id
            if len(worth) > OPENED:
                worth = worth[np.argsort(-promised[worth], kind="stable")]
            opened, later = worth[:OPENED], worth[OPENED:]
            below = level[opened] - 1
            quarter = 2 * (rows >> below[:, None] & 1)
            halves = []
            for right in (0, 1):
                before = (1 << quarter + right) - 1
                filled = self.kids[nodes[opened]]
                kid = np.where(filled >> (quarter + right) & 1, self.first_kid[nodes[opened]] + _ONES[filled & before], -1)
                halves.append((below, 2 * column[opened] + right, kid, self.highest[kid] @ weights))
            new = [np.concatenate(part) for part in zip(*halves, strict=True)]
            done = (new[0] == 0) & (new[3] >= least)
            if done.any():
                best = _best(np.append(best[0], new[3][done]), np.append(best[1], self.doc_ids[new[1][done]]), k)
            level, column, nodes, promised = (
                np.concatenate([old[later], part[new[0] > 0]]) for old, part in zip((level, column, nodes, promised), new, strict=True)
            )
        return best


def _best(scores: np.ndarray, doc_ids: np.ndarray, k: int) -> Best:
    order = np.lexsort((doc_ids, -scores))[:k]
    return scores[order], doc_ids[order]


def index_documents(docs: DataFrame) -> tuple[DataFrame, int]:
    """An index of the texts of ``docs`` (``doc_id``, ``text``), kept as a table, and how many have a term.

    Rows without a doc_id or without a term are left out. Rows that repeat a
    doc_id are documents of their own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = find_terms(batch["text"])[2]
            yield pa.RecordBatch.from_arrays([pa.array([len(np.unique(owners))]), pa.array([len(owners)])], ["documents", "words"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = texts.select("text").mapInArrow(count, "documents long, words long")
    documents, words = (n or 0 for n in counted.agg(F.sum("documents"), F.sum("words")).first())

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, found, held = [], [], 0
        for batch in batches:
            for k in range(0, len(batch), 1000):
                own = batch.slice(k, 1000)
                data, lengths, owners = find_terms(own["text"])
                if not len(lengths):
                    continue
                found.append((data, lengths, owners + sum(map(len, doc_ids))))
                doc_ids.append(own["doc_id"].to_numpy())
                held += len(lengths)
                if held >= SHARD_WORDS:
                    yield index_shard(np.concatenate(doc_ids), found, documents, words)
                    doc_ids, found, held = [], [], 0
        if found:
            yield index_shard(np.concatenate(doc_ids), found, documents, words)

    return keep_table(texts.mapInArrow(index, INDEX), "term-index"), documents


def term_weights(index: DataFrame, documents: int, wanted: set[bytes]) -> dict[bytes, int]:
    """Weight of each of the ``wanted`` terms that a document holds: a thousand times a log of its rareness."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for names, holding in zip(frame["terms"], frame["holding"], strict=True):
                own = [(t, n) for t, n in zip(names.split(b" "), np.frombuffer(holding, "<u4").tolist(), strict=True) if t in wanted]
                yield pd.DataFrame(own, columns=["term", "n"])

    held = index.select("terms", "holding").mapInPandas(count, "term binary, n long").groupBy("term").agg(F.sum("n"))
    return {bytes(t): math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in held.collect()}


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that match the text of each item best: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Each distinct term of an item counts once: rare terms most, and more the
    more often and the shorter the document has it. Scores are whole numbers;
    equal ones go by ascending doc_id. Only documents with a score above 0 are
    listed, so an item without a term that any has gets no rows. Null texts have
    no terms. Rows that repeat an item_id (null included) are one item with all
    their terms. Other columns are not used.
    """
    index, documents = index_documents(docs)
    spark = docs.sparkSession
    hits = spark.createDataFrame([], HITS)
    texts = items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text")).toLocalIterator()
    while block := {row["item_id"]: terms_of(row["text"]) for row in islice(texts, ITEMS)}:
        weights = term_weights(index, documents, set().union(*block.values()))
        hits = hits.union(search(index, {i: {t: weights[t] for t in own if weights.get(t)} for i, own in block.items()}, k))
    # Each task has its own best; a few tasks' are compared at a time, so that no item meets all of them at once.
    place = [F.desc("score"), F.asc("doc_id")]
    some = Window.partitionBy("item_id", F.spark_partition_id() % 64).orderBy(*place)
    hits = hits.withColumn("n", F.row_number().over(some)).where(F.col("n") <= k)
    ranked = hits.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*place)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search(index: DataFrame, items: dict[int | None, dict[bytes, int]], k: int) -> DataFrame:
    """Per task, the ``k`` best documents of its shards for each item, given its terms and their weights."""
    names = sorted(set().union(*items.values()))
    number = {t: n for n, t in enumerate(names)}
    asked = [(i, np.array([number[t] for t in own]), np.array(list(own.values()))) for i, own in items.items() if own]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked]
        for frame in frames:
            for shard in frame.itertuples(index=False):
                grid, rows = TermGrid(shard), np.full(len(names), -1)
                for row, term in enumerate(shard.terms.split(b" ")):
                    if term in number:
                        rows[number[term]] = row
                for n, (_, terms, weights) in enumerate(asked):
                    here = rows[terms] >= 0
                    if here.any():
                        best[n] = grid.search(rows[terms[here]], weights[here], best[n], k)
        for (item, *_), (scores, doc_ids) in zip(asked, best, strict=True):
            yield pd.DataFrame({"item_id": item, "doc_id": doc_ids, "score": scores}).astype({"item_id": "Int64"})

    return index.mapInPandas(run, HITS)
