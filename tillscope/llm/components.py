"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import keep_table


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest of them and the node.

    With ``larger``, each node does so for its larger neighbours, else for
    itself and its smaller ones. Minima are kept as a table, so that the join
    of a node with very many edges can be split.
    """
    if larger:
        around = edges.union(edges.select(F.col("dst"), F.col("src"))).toDF("node", "other")
    else:
        around = edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other"))
    least = keep_table(
        around.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least")), "stars"
    )
    tied = around.join(least, "node")
    if larger:
        tied = tied.where("other > node").select(F.col("other").alias("src"), F.col("least").alias("dst"))
    else:
        tied = tied.select(F.col("other").alias("src"), F.col("least").alias("dst")).union(
            least.select("node", "least")
        )
    return tied.where("src <> dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (two columns of ids), the smallest id that it is linked with.

    Returns ``node`` and ``component``, one row for each node that has an edge
    to another one. Large and small stars alternate until every edge leads to
    the smallest node of its component; the rounds grow with the logarithm of
    a component's size. Rows with nulls are ignored.
    """
    edges = keep_table(edges.toDF("src", "dst").where("src <> dst").distinct(), "edges")
    state = None
    while True:
        edges = keep_table(_stars(_stars(edges, larger=True), larger=False), "edges")
        now = edges.agg(
            F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))
        ).first()
        if now == state:
            return edges.toDF("node", "component")
        state = now
