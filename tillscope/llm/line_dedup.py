"""Removal of lines that many documents share, such as menus and licence notes.

Lines are exploded, normalised and hashed; the documents per hash are counted;
lines over the threshold go everywhere but in the first document, and what is
left is put together by position. All of it runs as DataFrame functions. A line
that a third of all documents hold is no bottleneck: its counts are summed
before they are shuffled, and the join back to the lines is one that Spark can
split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import BLANKS, keep_table, lower_ascii, others, packed, unpacked


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, max_documents: int = 1) -> DataFrame:
    """Drop lines found in more than ``max_documents`` documents, except in the smallest doc_id.

    Lines end at ``\\n`` and are compared without the ASCII white space at their
    ends and with A to Z in lower case; lines of fewer than ``min_chars``
    characters always stay. Repeats inside one document count once, and share
    its fate.

    Returns the columns of ``docs`` with ``text`` cut down, and ``n_lines``
    (before dropping) and ``n_dropped``; columns of these names are replaced. A null text counts as one empty line. A null doc_id has no place in the
    order, so its lines stay and do not count. Rows with the same doc_id count
    as one document, and each of them loses its own lines.
    """
    rest = others(docs, "doc_id", "text", "n_lines", "n_dropped")
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id", F.xxhash64(text).alias("text_key"), F.split(text, "\n").alias("lines"), packed(docs, rest)
    )
    key = lower_ascii(F.btrim("line", F.lit(BLANKS)))
    lines = (
        split.where(F.col("doc_id").isNotNull())
        .select("doc_id", "text_key", F.posexplode("lines").alias("pos", "line"))
        .where(F.char_length(key) >= min_chars)
        .select("doc_id", "text_key", "pos", F.unhex(F.md5(key)).alias("line_key"))
    )
    repeated = keep_table(
        lines.select("line_key", "doc_id")
        .distinct()
        .groupBy("line_key")
        .agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc"))
        .where(F.col("documents") > max_documents)
        .select("line_key", "first_doc"),
        "repeated-lines",
    )
    dropped = (
        lines.join(repeated, "line_key")
        .where(F.col("doc_id") != F.col("first_doc"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    n_lines = F.size("lines")
    positions = F.array_except(F.sequence(F.lit(0), n_lines - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
        F.transform(positions, lambda i: F.get("lines", i))
    )
    return split.join(dropped, ["doc_id", "text_key"], "left").select(
        "doc_id",
        F.array_join(kept, "\n").alias("text"),
        *unpacked(rest),
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
