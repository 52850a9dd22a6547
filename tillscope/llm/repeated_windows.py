"""Windows of fixed length whose content occurs more than once in a corpus.

Each window of symbols (bytes or words) is filed under the least hash of the
shorter runs in it. Equal windows have the same least run at the same place, and
neighbouring windows mostly share theirs, so one row stands for a whole context
of windows. Only contexts whose run occurs elsewhere go on:

* contexts equal to another one repeat as a whole;
* contexts that share a run but differ, as at the edges of a shared passage, are
  brought together by run, and a ``resolver`` (a suffix array or automaton)
  finds the windows that repeat. Only one of each set of equal contexts goes
  there;
* if a run has more different contexts than one task should hold, each is split
  in two, whose windows share a longer run, and these are brought together anew.
  Contexts at the edges of a passage soon find no partner, so few go on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import keep_table

#: Different contexts of one run that a resolver gets at most.
TOGETHER = 256
#: Symbols that a resolver gets at once, give or take one run's contexts.
RESOLVED_SYMBOLS = 1 << 19

FILED = ["doc_id", "start", "size", "run", "content"]
SPAN = "doc_id long, start int, end int"
#: Half a context: the place of its run in it and the size of that run come after its own start.
HALF = "run long, content long, doc_id long, start int, place int, size int, symbols binary"

_MIX = np.uint64(0x9E3779B97F4A7C15)

#: From the contexts of some runs, in the order of the corpus, to a flag for each of their windows.
Resolver = Callable[[list[np.ndarray]], list[np.ndarray]]


@dataclass(frozen=True)
class Windows:
    """What a window is: ``symbols`` of a text, window length, and length of the runs (``run`` < ``length``)."""

    symbols: Callable[[str | None], np.ndarray]
    length: int
    run: int


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a = (a ^ (a >> np.uint64(32))) * _MIX + b
    return (a ^ (a >> np.uint64(29))) * _MIX


def _run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` symbols, from those of half the length."""
    hashes, size = _mixed(symbols.astype(np.uint64) + np.uint64(1), _MIX), 1
    while size < length:
        step = min(size, length - size)
        hashes = _mixed(hashes[:-step], hashes[step:])
        size += step
    return hashes


def contexts(symbols: np.ndarray, length: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First symbol, number of symbols and run hash of the contexts that hold every window once."""
    if len(symbols) < length:
        return (np.zeros(0, np.int64),) * 3
    hashes = _run_hashes(symbols, run)
    bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    least, size, width = hashes & ~bits | np.arange(len(hashes), dtype=np.uint64), 1, length - run + 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    place = (least & bits).astype(np.int64)
    starts = np.concatenate([[0], np.nonzero(np.diff(place))[0] + 1])
    sizes = np.diff(np.append(starts, len(place))) + length - 1
    return starts, sizes, hashes[place[starts]].view(np.int64)


def _filed(texts: DataFrame, windows: Windows) -> DataFrame:
    """All contexts of the corpus: document, first symbol, symbols, run and content hash."""

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, held = [], 0
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                symbols = windows.symbols(text)
                starts, sizes, runs = contexts(symbols, windows.length, windows.run)
                if not len(starts):
                    continue
                ends = (starts + sizes).tolist()
                content = [xxhash.xxh3_64_intdigest(symbols[a:b]) for a, b in zip(starts.tolist(), ends, strict=True)]
                found.append((np.full(len(starts), doc_id), starts, sizes, runs, np.array(content, np.uint64).view(np.int64)))
                held += len(starts)
                if held > 200_000:
                    yield pd.DataFrame(dict(zip(FILED, map(np.concatenate, zip(*found, strict=True)), strict=True)))
                    found, held = [], 0
            if found:
                yield pd.DataFrame(dict(zip(FILED, map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return texts.mapInPandas(file, "doc_id long, start int, size int, run long, content long")


def _spans(doc_id: int, start: int, flags: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """Runs of flagged windows as spans of symbols."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]])))
    for first, after in edges.reshape(-1, 2).tolist():
        yield doc_id, start + first, start + after - 1 + length


def _resolved(cold: DataFrame, windows: Windows, resolver: Resolver, kind: np.dtype) -> DataFrame:
    """Spans that the resolver finds in contexts of runs that are small enough for one task."""

    def resolve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[int, int, np.ndarray]] = []
        total, last = 0, None

        def done() -> pd.DataFrame:
            flags = resolver([own for *_, own in held])
            spans = [s for (d, a, _), f in zip(held, flags, strict=True) for s in _spans(d, a, f, windows.length)]
            return pd.DataFrame(spans, columns=["doc_id", "start", "end"])

        for frame in frames:
            for run, doc_id, start, own in frame[["run", "doc_id", "start", "symbols"]].itertuples(index=False):
                if total >= RESOLVED_SYMBOLS and run != last:
                    yield done()
                    held, total = [], 0
                held.append((doc_id, start, np.frombuffer(own, kind)))
                total, last = total + len(held[-1][-1]), run
        if held:
            yield done()

    together = cold.repartition("run").sortWithinPartitions("run", "doc_id", "start")
    return together.mapInPandas(resolve, SPAN)


def _halves(crowded: DataFrame, windows: Windows, kind: np.dtype) -> DataFrame:
    """Each context as two, by which side of its run the windows reach further on.

    The windows of a half share the run and at least half of what a window has
    beside it, which makes their new run. Equal windows come to the same half.
    """
    length = windows.length

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, start, place, run, own in frame[["doc_id", "start", "place", "size", "symbols"]].itertuples(index=False):
                own, beside = np.frombuffer(own, kind), length - run
                last = len(own) - length  # the last window; the first is 0
                if place < 0:  # the least run, among those that all windows hold
                    place = last + int(np.argmin(_run_hashes(own, run)[last : beside + 1] >> np.uint64(24)))
                more = (beside + 1) // 2
                before = 0, min(last, place - more), place - more, run + more
                after = max(0, place - more + 1), last, place, run + beside - more + 1
                for first, final, new_place, new_run in (before, after):
                    if first > final:
                        continue
                    part, held = own[first : final + length], own[new_place : new_place + new_run]
                    hashes = np.array([xxhash.xxh3_64_intdigest(held), xxhash.xxh3_64_intdigest(part)], np.uint64).view(np.int64)
                    rows.append((*hashes.tolist(), doc_id, start + first, new_place - first, new_run, part.tobytes()))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in HALF.split(", ")])

    # Contexts of one run lie together; dealt out anew, all tasks have as many.
    return crowded.repartition("doc_id", "start").mapInPandas(split, HALF)


def _split_apart(
    crowded: DataFrame, windows: Windows, resolver: Resolver, kind: np.dtype, keep_first: bool
) -> Iterator[DataFrame]:
    """The spans of runs with very many contexts, split until a resolver can take what is left of each."""
    context = F.struct("doc_id", "start", "place", "size", "symbols")
    while not crowded.isEmpty():
        halves = keep_table(_halves(crowded, windows, kind), "halved-contexts")
        classes = halves.groupBy("run", "content").agg(F.count("*").alias("n"), F.min(context).alias("first"))
        classes = keep_table(classes, "half-classes")
        repeated = classes.where("n > 1").select("run", "content", F.col("first.doc_id").alias("d"), F.col("first.start").alias("s"))
        copied = halves.join(repeated, ["run", "content"])
        if keep_first:
            copied = copied.where("doc_id <> d or start <> s")
        symbols = F.octet_length("symbols") / kind.itemsize
        yield copied.select("doc_id", "start", (F.col("start") + symbols).cast("int").alias("end"))
        kinds = classes.groupBy("run").agg(F.count("*").alias("kinds")).where("kinds > 1")
        left = keep_table(classes.join(kinds, "run").select("run", "kinds", "first.*"), "mixed-halves")
        yield _resolved(left.where(F.col("kinds") <= TOGETHER), windows, resolver, kind)
        crowded = left.where(F.col("kinds") > TOGETHER)


def repeated_spans(texts: DataFrame, windows: Windows, resolver: Resolver, keep_first: bool) -> DataFrame:
    """Spans of symbols covered by windows that occur elsewhere, or with ``keep_first`` earlier.

    ``texts`` has ``doc_id`` (not null) and ``text``. Earlier is a smaller
    doc_id, or the same and a smaller start. Returns ``doc_id`` and ``spans``,
    an array of ``start`` and ``end``, for documents that have any.
    """
    filed = _filed(texts, windows)
    shared = keep_table(filed.groupBy("run").count().where("count > 1").select("run"), "shared-runs")
    filed = keep_table(filed.join(shared, "run").select(FILED), "shared-contexts")
    place = F.struct("doc_id", "start", "size")
    classes = keep_table(
        filed.groupBy("run", "content").agg(F.count("*").alias("n"), F.min(place).alias("first")), "contexts"
    )
    copied = filed.join(classes.where("n > 1"), ["run", "content"])
    if keep_first:
        copied = copied.where(place != F.col("first"))
    copied = copied.select("doc_id", "start", (F.col("start") + F.col("size")).alias("end"))

    kinds = keep_table(classes.groupBy("run").agg(F.count("*").alias("kinds")).where("kinds > 1"), "mixed-runs")
    wanted = classes.join(kinds, "run").select("run", "kinds", "first.*")
    asked = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("run", "kinds", "start", "size")).alias("asked"))
    kind = windows.symbols("").dtype

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for k in range(0, len(frame), 256):
                rows = []
                for doc_id, text, asked in frame.iloc[k : k + 256][["doc_id", "text", "asked"]].itertuples(index=False):
                    symbols = windows.symbols(text)
                    for a in asked:
                        own = symbols[a["start"] : a["start"] + a["size"]]
                        rows.append((a["run"], a["kinds"], doc_id, a["start"], own.tobytes()))
                yield pd.DataFrame(rows, columns=["run", "kinds", "doc_id", "start", "symbols"])

    mixed = keep_table(
        texts.join(asked, "doc_id").mapInPandas(cut, "run long, kinds long, doc_id long, start int, symbols binary"),
        "mixed-contexts",
    )
    spans = copied.union(_resolved(mixed.where(F.col("kinds") <= TOGETHER), windows, resolver, kind))
    crowded = mixed.where(F.col("kinds") > TOGETHER).withColumn("place", F.lit(-1)).withColumn("size", F.lit(windows.run))
    for more in _split_apart(crowded, windows, resolver, kind, keep_first):
        spans = spans.union(more)
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def covered(spans: list | np.ndarray | None, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a span."""
    change = np.zeros(size + 1, np.int64)
    if spans is not None and len(spans):
        bounds = np.array([(s["start"], s["end"]) for s in spans]).clip(0, size)
        np.add.at(change, bounds[:, 0], 1)
        np.add.at(change, bounds[:, 1], -1)
    return change.cumsum()[:size] > 0


def with_spans(docs: DataFrame, spans: DataFrame) -> tuple[DataFrame, Column]:
    """``docs`` with its ``spans`` (null where there are none), joined by doc_id."""
    found = spans.select(F.col("doc_id").alias("_of"), F.col("spans").alias("_spans"))
    return docs.join(found, F.col("doc_id") == F.col("_of"), "left"), F.col("_spans")
