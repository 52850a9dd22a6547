"""Token ids of a corpus as binary files of fixed-width numbers.

Each id takes the fewest bits that the vocabulary needs. A file holds blocks of
packed ids, then its tables, then a short tail that says how long they are:

* blocks: ``BLOCK`` ids each (the last may have fewer), little-endian, from the lowest bit up;
* 64-bit numbers: the byte at which each block starts, and where the last ends;
* for each document its doc_id, then the number of ids before it in the file;
* the tail: bits of an id, blocks, documents, ids, and ``MAGIC``.

Any stretch of ids is read by its blocks alone, which numpy unpacks at once.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..settings import checkpoint_root
from .common import joined_bytes, keep_table
from .packing import BYTE_OF

#: Ids in a block.
BLOCK = 1 << 12
#: Ids that are packed and written, or read and handed on, at once, give or take one document.
BUFFER = 1 << 20
#: Stretches of text that are encoded as one.
JOINED = 1 << 12
MAGIC = 0x73_6B_63_6F_6C_62_64_69
#: Stands for a null doc_id in a file.
NO_ID = np.iinfo(np.int64).min
#: First bytes of white space in UTF-8; other characters share some of them.
BLANK_STARTS = [*b"\t\n\v\f\r\x1c\x1d\x1e\x1f ", 0xC2, 0xE1, 0xE2, 0xE3]

#: How byte-level tokenizers split a text before they merge bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

FILES = "part long, path string, documents long, ids long"


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def _overlaps(width: int) -> Iterator[tuple[int, int, int]]:
    """Which of 8 ids of ``width`` bits lies in which of their ``width`` bytes, and how far it is shifted."""
    for number in range(8):
        for byte in range(number * width // 8, (number * width + width + 7) // 8):
            yield number, byte, 8 * byte - number * width


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """``ids`` at ``width`` bits each, filled up to whole bytes."""
    eights = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    eights.reshape(-1)[: len(ids)] = ids
    packed = np.zeros((len(eights), width), np.uint8)
    for number, byte, shift in _overlaps(width):
        own = eights[:, number]
        packed[:, byte] |= (own >> np.uint64(shift) if shift >= 0 else own << np.uint64(-shift)).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * width + 7) // 8]


def unpack_ids(packed: bytes, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids that :func:`pack_ids` put together."""
    rows = -(-count // 8)
    own = np.zeros((rows, width), np.uint8)
    held = np.frombuffer(packed, np.uint8)[: rows * width]
    own.reshape(-1)[: len(held)] = held
    ids = np.zeros((rows, 8), np.uint64)
    for number, byte, shift in _overlaps(width):
        part = own[:, byte].astype(np.uint64)
        ids[:, number] |= part << np.uint64(shift) if shift >= 0 else part >> np.uint64(-shift)
    return (ids.reshape(-1)[:count] & np.uint64((1 << width) - 1)).astype("<u4")


def word_merger(tokenizer_json: str) -> tiktoken.Encoding | None:
    """The same merges as those of a byte-level tokenizer, several times as fast; None if its ids are in another order."""
    model = json.loads(tokenizer_json)["model"]
    merges = [m if isinstance(m, str) else " ".join(m) for m in model.get("merges", [])]
    merged = [model["vocab"].get(m.replace(" ", ""), -1) for m in merges]
    if merged != sorted(merged) or model.get("ignore_merges") or model.get("dropout"):
        return None
    ranks = {bytes(map(BYTE_OF.get, t)): n for t, n in model["vocab"].items() if BYTE_OF.keys() >= set(t)}
    if len(ranks) < 256 + len(set(merged)):
        return None
    return tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encoder(tokenizer_json: str) -> Callable[[pa.Array], list[np.ndarray]]:
    """A function from texts to their token ids, without special tokens at the ends.

    Byte-level tokenizers that split off words with the space before them give
    the same ids for the stretches from one such space to the next. Of the texts
    given at once, each distinct stretch is then encoded once.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    splitter = tokenizer.pre_tokenizer.__getstate__() if tokenizer.pre_tokenizer else b""
    by_words = (
        b'"type":"ByteLevel"' in splitter and b'"add_prefix_space":false' in splitter
        and b'"use_regex":true' in splitter and not tokenizer.normalizer
    )
    # A space before one of these may belong to a longer run of blanks, so the text is not cut there.
    special = tokenizer.get_added_tokens_decoder()
    spelled = np.zeros(max(tokenizer.get_vocab().values(), default=0) + 1, np.int64)  # bytes that each id stands for
    for token, number in tokenizer.get_vocab().items():
        spelled[number] = len(token.encode() if number in special else token)
    joined = np.zeros(256, bool)
    joined[BLANK_STARTS] = True
    joined[[t.content.encode()[0] for t in special.values()]] = True

    merger = word_merger(tokenizer_json) if by_words else None

    def encode_all(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_joined(stretches: pa.LargeStringArray) -> pa.LargeListArray:
        """The ids of all ``stretches``, which are encoded as few texts and then told apart by their bytes."""
        ends, data = joined_bytes(stretches)
        parts = [str(data[a:b], "utf-8") for a, b in pairwise([*ends[:-1:JOINED].tolist(), int(ends[-1])])]
        coded = [merger.encode_to_numpy(p, disallowed_special=()) for p in parts] if merger else encode_all(parts)
        ids = np.concatenate([*coded, np.zeros(0, np.uint32)])
        places = np.searchsorted(np.append(0, np.cumsum(spelled[ids])), ends)
        return pa.LargeListArray.from_arrays(places, ids)

    def encode(texts: pa.Array) -> list[np.ndarray]:
        if not by_words:
            return encode_all(texts.fill_null("").to_pylist())
        ends, data = joined_bytes(texts)
        cut = np.zeros(len(data) + 1, bool)
        cut[: len(data) - 1] = (data[:-1] == 32) & ~joined[data[1:]]
        cut[ends] = True
        bounds = np.flatnonzero(cut)
        stretches = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
        distinct = stretches.dictionary_encode()
        # Only those at the start of a text do not begin with such a space.
        inner = pc.starts_with(distinct.dictionary, " ")
        for token in special.values():
            inner = pc.and_not(inner, pc.match_substring(distinct.dictionary, token.content))
        first = encode_all(distinct.dictionary.filter(pc.invert(inner)).to_pylist())
        coded = pa.concat_arrays([encode_joined(distinct.dictionary.filter(inner)), _lists(first)])
        order = np.argsort(~inner.to_numpy(zero_copy_only=False), kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        used = coded.take(pa.array(place[distinct.indices.to_numpy()]))
        places = used.offsets.to_numpy()[np.searchsorted(bounds, ends)]
        return np.split(used.values.to_numpy(), places[1:-1])

    return encode


def _lists(rows: list[np.ndarray]) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, rows)]), np.concatenate([*rows, np.zeros(0, np.uint32)]))


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def write_file(path: str, width: int, documents: Iterator[tuple[int, np.ndarray]]) -> tuple[int, int]:
    """Write ``documents`` (doc_id and ids) to a new file; returns how many there are, and how many ids."""
    system, place = _opened(path)
    doc_ids, starts, blocks, held, size = [], [0], [0], [], 0

    with system.open_output_stream(place) as out:

        def flush(whole: bool) -> None:
            nonlocal held, size
            ids = np.concatenate([*held, np.zeros(0, np.uint32)])
            end = len(ids) if whole else len(ids) // BLOCK * BLOCK
            for k in range(0, end, BLOCK):
                packed = pack_ids(ids[k : min(k + BLOCK, end)], width)
                blocks.append(blocks[-1] + len(packed))
                out.write(packed)
            held, size = [ids[end:]], len(ids) - end

        for doc_id, ids in documents:
            doc_ids.append(doc_id)
            starts.append(starts[-1] + len(ids))
            held.append(ids)
            size += len(ids)
            if size >= BUFFER:
                flush(whole=False)
        flush(whole=True)
        tail = [width, len(blocks) - 1, len(doc_ids), starts[-1], MAGIC]
        out.write(np.array([*blocks, *doc_ids, *starts, *tail], "<i8").tobytes())
    return len(doc_ids), starts[-1]


class TokenFile:
    """A file of packed ids, opened for reading at any place."""

    def __init__(self, path: str):
        system, place = _opened(path)
        self.file = system.open_input_file(place)
        size = self.file.size()
        self.width, blocks, documents, self.ids, magic = np.frombuffer(self.file.read_at(40, size - 40), "<i8").tolist()
        if magic != MAGIC:
            raise ValueError(f"not a whole file of token ids: {path}")
        numbers = blocks + 2 * documents + 2
        tables = np.frombuffer(self.file.read_at(8 * numbers, size - 40 - 8 * numbers), "<i8")
        self.blocks, self.doc_ids, self.starts = np.split(tables, [blocks + 1, blocks + 1 + documents])

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` up to ``end``, read by their blocks alone."""
        if start >= end:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK, -(-end // BLOCK)
        offset = int(self.blocks[first])
        packed = self.file.read_at(int(self.blocks[last]) - offset, offset)
        return unpack_ids(packed, self.width, end - first * BLOCK)[start - first * BLOCK :]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """doc_id, place of the first id, and ids of all documents in turn."""
        k = 0
        while k < len(self.doc_ids):
            end = max(k + 1, int(np.searchsorted(self.starts, self.starts[k] + BUFFER, "right")) - 1)
            ids = self.read(int(self.starts[k]), int(self.starts[end]))
            for d in range(k, end):
                a, b = self.starts[d] - self.starts[k], self.starts[d + 1] - self.starts[k]
                yield int(self.doc_ids[d]), int(self.starts[d]), ids[a:b]
            k = end


def write_token_files(
    docs: DataFrame, tokenizer_json: str, end_id: int = 0, folder: str | None = None
) -> DataFrame:
    """Encode the texts of ``docs`` (``doc_id``, ``text``) and write their ids in ascending doc_id order.

    ``tokenizer_json`` is the content of a tokenizer file. Each text's ids are
    followed by ``end_id``, so that a null or empty text has one. A text that
    spells a special token gets that token's id, as the tokenizer does it. Rows
    without a doc_id come first; rows that repeat one stay apart, in stored order.
    Other columns are not used.

    Returns one row for each file: ``path``, number of ``documents`` and ``ids``,
    and ``first_id``, the number of ids in all files before it. ``folder`` must
    be one that all executors share and pyarrow can write to; by default it is
    a new one under the session's checkpoint folder. A task that runs again
    writes a new file, and only finished files are listed.
    """
    width = bits_for(max(end_id + 1, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1)
    spark = docs.sparkSession
    folder = folder or f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        part, encode = TaskContext.get().partitionId(), encoder(tokenizer_json)
        system, place = _opened(folder)
        system.create_dir(place)

        def documents() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                doc_ids = batch["doc_id"].fill_null(NO_ID).to_pylist()
                for doc_id, ids in zip(doc_ids, encode(batch["text"]) if doc_ids else [], strict=True):
                    yield doc_id, np.append(ids, np.uint32(end_id))

        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.ids"
        row = (part, path, *write_file(path, width, documents()))
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["part", "path", "documents", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = ["doc_id", "place"]  # the place keeps rows of one doc_id apart, however many there are
    texts = texts.withColumn("place", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    files = keep_table(texts.select("doc_id", "text").mapInArrow(write, FILES), "token-file-list")
    # One row a file, so one task adds them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.where("documents > 0").select(
        "path", "documents", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first_id")
    )


def read_token_files(files: DataFrame) -> DataFrame:
    """All documents in ``files``: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``files`` is what :func:`write_token_files` returned. ``ids`` is binary, 32-bit little-endian.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, first in zip(frame["path"], frame["first_id"], strict=True):
                rows, held = [], 0
                for doc_id, start, ids in TokenFile(path).documents():
                    rows.append((None if doc_id == NO_ID else doc_id, first + start, ids.tobytes()))
                    held += len(ids)
                    if held >= BUFFER:
                        yield _frame(rows)
                        rows, held = [], 0
                yield _frame(rows)

    spread = files.repartition(max(1, files.count()))
    return spread.mapInPandas(read, "doc_id long, start long, ids binary")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64", "start": "int64"})
