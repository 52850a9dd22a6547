"""Exact quantiles without gathering all values in one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer. For per-customer measures that is one value per customer, so
it does not scale. Here the exact order statistics are found in three small
jobs instead:

1. a histogram ``(measure, value, count)`` (partial aggregation shrinks it);
2. approximate quantiles of the distinct values cut each measure into about
   equal buckets, and the rows per bucket are counted (one row per bucket
   reaches the driver);
3. only the buckets holding a wanted position are scanned, with a running
   count inside each bucket, and the wanted values (a handful of rows) come back.

The bucket bounds are literals, so recomputing any step gives the same
buckets; no checkpoint is needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..settings import shuffle_partitions

_G, _V, _N, _B = "__measure", "__value", "__n", "__bucket"


def order_statistics(
    df: DataFrame,
    measure_col: str,
    value_col: str,
    positions_for: Callable[[str, int], list[int]],
    buckets: int | None = None,
) -> tuple[dict[str, int], dict[str, dict[int, float]]]:
    """Exact values at 0-based positions of each measure's ascending sorted values.

    ``df`` holds one row per observation: a measure name and a value (nulls are
    skipped). ``positions_for(measure, n)`` names the positions wanted once the
    measure's count ``n`` is known. Returns ``(counts, {measure: {pos: value}})``
    with values as doubles.
    """
    spark = df.sparkSession
    n_buckets = buckets or max(1, shuffle_partitions(spark))
    hist = (
        df.select(F.col(measure_col).cast("string").alias(_G), F.col(value_col).cast("double").alias(_V))
        .where(F.col(_V).isNotNull())
        .groupBy(_G, _V)
        .agg(F.count(F.lit(1)).alias(_N))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        if probs:
            bound_rows = hist.groupBy(_G).agg(F.percentile_approx(_V, probs, 10000).alias("b")).collect()
            bounds = {r[_G]: [float(x) for x in r["b"]] for r in bound_rows}
        else:
            bounds = {}
        if bounds:
            pairs = []
            for g, bs in bounds.items():
                pairs += [F.lit(g), F.array(*[F.lit(x) for x in bs])]
            edge_map = F.create_map(*pairs)
            bucket = F.size(F.filter(F.element_at(edge_map, F.col(_G)), lambda x: x < F.col(_V)))
        else:
            bucket = F.lit(0)
        placed = hist.withColumn(_B, bucket.cast("int"))
        totals = placed.groupBy(_G, _B).agg(F.sum(_N).alias("t")).collect()

        by_group: dict[str, dict[int, int]] = {}
        for r in totals:
            by_group.setdefault(r[_G], {})[r[_B]] = int(r["t"])
        counts = {g: sum(v.values()) for g, v in by_group.items()}

        targets = []
        for g, sizes in by_group.items():
            wanted = sorted(set(positions_for(g, counts[g])))
            start, cum = {}, 0
            for b in sorted(sizes):
                start[b] = cum
                cum += sizes[b]
            for p in wanted:
                if p < 0 or p >= counts[g]:
                    raise ValueError(f"position {p} outside 0..{counts[g] - 1} for {g}")
                b = max(x for x in start if start[x] <= p)
                targets.append((g, b, p - start[b], p))
        if not targets:
            return counts, {g: {} for g in counts}

        target_df = spark.createDataFrame(targets, f"{_G} string, {_B} int, k long, p long")
        wanted_buckets = placed.join(
            F.broadcast(target_df.select(_G, _B).distinct()), [_G, _B], "left_semi"
        )
        w = Window.partitionBy(_G, _B).orderBy(_V).rowsBetween(Window.unboundedPreceding, 0)
        running = wanted_buckets.withColumn("cum", F.sum(_N).over(w))
        hits = (
            running.join(F.broadcast(target_df), [_G, _B])
            .where((F.col("cum") - F.col(_N) <= F.col("k")) & (F.col("k") < F.col("cum")))
            .select(_G, "p", _V)
            .collect()
        )
        values: dict[str, dict[int, float]] = {g: {} for g in counts}
        for r in hits:
            values[r[_G]][int(r["p"])] = float(r[_V])
        return counts, values
    finally:
        hist.unpersist()


def interpolation_positions(n: int, probs: list[float]) -> list[int]:
    """Positions needed for linear-interpolated quantiles of ``n`` sorted values."""
    out = []
    for q in probs:
        h = (n - 1) * q
        lo = int(math.floor(h))
        out += [lo, min(lo + 1, n - 1)]
    return out


def interpolate(values: dict[int, float], n: int, q: float) -> float:
    """Quantile at ``q``: position h = (n-1)q between v[floor h] and v[floor h + 1]."""
    h = (n - 1) * q
    lo = int(math.floor(h))
    hi = min(lo + 1, n - 1)
    v_lo, v_hi = values[lo], values[hi]
    return v_lo + (v_hi - v_lo) * (h - lo)


def exact_quantiles(
    df: DataFrame, measure_col: str, value_col: str, probs: list[float]
) -> tuple[dict[str, int], dict[str, list[float]]]:
    """Linear-interpolated exact quantiles at ``probs`` for every measure in ``df``."""
    counts, values = order_statistics(
        df, measure_col, value_col, lambda _g, n: interpolation_positions(n, probs)
    )
    edges = {g: [interpolate(values[g], counts[g], q) for q in probs] for g in counts}
    return counts, edges
