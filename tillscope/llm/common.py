"""Helpers shared by the corpus operators: kept tables, and columns that ride along."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.kept import keep_table as keep_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = " \t\n\x0b\f\r"


def others(df: DataFrame, *named: str) -> list[str]:
    """The columns of ``df`` besides ``named`` (Spark compares names without case)."""
    taken = {n.lower() for n in named}
    return [c for c in df.columns if c.lower() not in taken]


def packed(df: DataFrame, names: list[str]) -> Column:
    """The columns ``names`` as one struct ``rest``, so that no name can clash on the way."""
    return F.struct(F.lit(0).alias("_"), *[df[f"`{n}`"] for n in names]).alias("rest")


def unpacked(names: list[str]) -> list[Column]:
    """The columns that :func:`packed` put together, under their own names."""
    return [F.col("rest").getField(n).alias(n) for n in names]


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case; all other characters as they are."""
    ascii_only = F.octet_length(text) == F.char_length(text)  # then lower() does the same and is faster
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text ends in the bytes of all, after a first 0, and these bytes; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return ends - ends[0], np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
