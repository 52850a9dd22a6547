"""What document filters remove in every order in which they could run.

Whether a filter removes a document depends on the filters before it. Spark
counts the documents by the set of filters that they fail, which leaves a few
rows for each part of the corpus. The sets are a matrix with 0 where a filter
fails and infinity elsewhere, the orders a matrix with the step at which each
filter runs. Their min-plus product is the step that removes a document.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from .common import keep_table

MARKS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def removal_steps(failed: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """For each set of failed filters (bits) and each order of filters, the step that removes; a step too many if none.

    ``orders`` has a row for each order with the numbers of the filters in it.
    """
    size = orders.shape[1]
    position = np.argsort(orders, axis=1) + 1  # the inverse permutation: the step of each filter
    fails = (failed[:, None] >> np.arange(size)) & 1 == 1
    return np.where(fails[:, None, :], position[None, :, :], size + 1).min(axis=2)


def audit_orders(counts: pd.DataFrame, names: str) -> pd.DataFrame:
    """The audit of one part from its ``counts``: ``failed`` (bits), ``documents``, ``good`` and ``toxic``."""
    orders = np.array(list(permutations(range(len(names)))))
    failed = counts["failed"].to_numpy()
    steps = removal_steps(failed, orders)
    fails = (failed[:, None] >> np.arange(len(names))) & 1 == 1
    place = (np.broadcast_to(np.arange(len(orders)), steps.shape), steps - 1)

    def scattered(weights: pd.Series) -> np.ndarray:
        """The sum of ``weights`` for each order and step."""
        total = np.zeros((len(orders), len(names) + 1), np.int64)
        np.add.at(total, place, weights.to_numpy()[:, None])
        return total[:, :-1]

    documents = counts["documents"].to_numpy()
    removed = scattered(counts["documents"])
    failing = documents @ fails  # by filter, in any order
    alone = documents @ (fails & (fails.sum(axis=1) == 1)[:, None])
    shapley = np.zeros(len(names), np.int64)
    np.add.at(shapley, orders, removed)
    return pd.DataFrame(
        {
            "filter_order": np.repeat(["".join(names[f] for f in order) for order in orders], len(names)),
            "step": np.tile(np.arange(1, len(names) + 1), len(orders)),
            "kept": (documents.sum() - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (failing[orders] - removed).ravel(),
            "unique_fails": alone[orders].ravel(),
            "good_lost": scattered(counts["good"]).ravel(),
            "toxic_lost": scattered(counts["toxic"]).ravel(),
            "shapley": shapley[orders].ravel(),
        }
    )


def audit_filters(judged: DataFrame, names: str) -> DataFrame:
    """What each filter removes at each step of every order, by part of the corpus.

    ``judged`` has a row for each document: ``part`` (a null is the part ``""``),
    ``failed`` (bit k is set if the document fails the filter ``names[k]``; a null
    fails none), ``good`` and ``toxic`` (null is false). The number of orders is
    the factorial of that of filters, so ``names`` should be short.

    Returns for each part, ``filter_order`` and ``step`` (from 1) the documents
    ``kept`` after it, ``removed`` by it, ``redundant`` (failing its filter, but
    removed before), ``unique_fails`` (failing its filter only), ``good_lost`` and
    ``toxic_lost`` (removed by it), and ``shapley``: what its filter removes in all
    orders together. A part without documents has no rows.
    """
    is_set = lambda name: F.count_if(F.col(name)).alias(name)
    counts = judged.groupBy(F.coalesce("part", F.lit("")).alias("part"), F.coalesce("failed", F.lit(0)).alias("failed"))
    counts = counts.agg(F.count("*").alias("documents"), is_set("good"), is_set("toxic"))

    def audit(key: tuple[str], own: pd.DataFrame) -> pd.DataFrame:
        found = audit_orders(own, names)
        found.insert(0, "part", key[0])
        return found

    return counts.groupBy("part").applyInPandas(audit, AUDIT)


@F.pandas_udf(IntegerType())
def text_failures(texts: pd.Series) -> pd.Series:
    """Bits of the filters on a text alone that it fails; a null is an empty text.

    From the lowest: under 100 words; under 80 % of its words distinct; over 10 %
    capitals (A to Z) among its characters; any of the ``MARKS``.
    """

    def failures(text: str | None) -> int:
        own = (text or "").encode("utf-8", "surrogatepass")
        words = own.split()
        capitals = len(own) - len(own.translate(None, CAPITALS))
        return (
            (len(words) < 100)
            | (100 * len(set(words)) < 80 * len(words)) << 1
            | (100 * capitals > 10 * len(text or "")) << 2
            | (len(own.translate(None, MARKS)) < len(own)) << 3
        )

    return texts.map(failures, na_action=None).astype("int32")


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``lang``) as :func:`audit_filters` takes them, for the filters ABCDE.

    A to D are those of :func:`text_failures`. E fails a text that is the same as
    one with a smaller doc_id; rows without a doc_id never fail it, nor do rows
    that repeat the smallest. ``labels`` tells by ``doc_id`` which documents are
    good (``quality`` is 1) and ``toxic`` (1); of repeated rows, one is enough.
    """
    own = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("lang").alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("content"),
        text_failures("text").alias("failed"),
    )
    own = keep_table(own, "measured-documents")
    # Meeting on both columns, no text with many copies lands in one task.
    firsts = own.groupBy("content").agg(F.min("doc_id").alias("doc_id")).select("*", F.lit(0).alias("copied"))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    copied = F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("copied", F.lit(16)))
    return (
        own.join(firsts, ["content", "doc_id"], "left").join(known, "doc_id", "left")
        .select("doc_id", "part", F.col("failed").bitwiseOR(copied).alias("failed"), "good", "toxic")
    )
