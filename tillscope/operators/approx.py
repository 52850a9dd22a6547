"""Approximate figures for very large customer bases.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``),
which merge across partitions in fixed memory; quantiles use the
Greenwald-Khanna summaries of ``percentile_approx``. Both are computed with
map-side partial aggregation, so no task ever holds all customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_label, week_label, week_start
from .cohorts import assign_cohorts
from .revenue import _revenue_or_zero
from .rfm import bin_of

# Relative standard deviation of the distinct-count sketches: about 1%,
# so a 5% tolerance is five standard deviations.
SKETCH_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_kpi_distinct(valid: DataFrame) -> DataFrame:
    """total_revenue (exact), approx_orders, approx_customers (one row)."""
    return valid.agg(
        _revenue_or_zero().alias("total_revenue"),
        F.approx_count_distinct("order_id", SKETCH_RSD).alias("approx_orders"),
        F.approx_count_distinct("customer_id", SKETCH_RSD).alias("approx_customers"),
    )


def approx_weekly_active_customers(valid: DataFrame) -> DataFrame:
    """week, approx_customers, approx_orders per Monday-to-Sunday week with sales."""
    return (
        valid.groupBy(week_start(F.col("order_date")).alias("monday"))
        .agg(
            F.approx_count_distinct("customer_id", SKETCH_RSD).alias("approx_customers"),
            F.approx_count_distinct("order_id", SKETCH_RSD).alias("approx_orders"),
        )
        .select(week_label(F.col("monday")).alias("week"), "approx_customers", "approx_orders")
    )


def approx_cohort_analysis(tx: DataFrame) -> DataFrame:
    """cohort_month, cohort_index, active_customers estimated by a sketch per cell."""
    lines = assign_cohorts(tx)
    return lines.groupBy("cohort_month", "cohort_index").agg(
        F.approx_count_distinct("customer_id", SKETCH_RSD).alias("active_customers")
    ).select(month_label(F.col("cohort_month")).alias("cohort_month"), "cohort_index", "active_customers")


def approx_quintile_edges(metrics: DataFrame) -> dict[str, list[float]]:
    """Inner quintile edges of recency, frequency and monetary from quantile summaries."""
    probs = [0.2, 0.4, 0.6, 0.8]
    row = metrics.agg(
        *[
            F.percentile_approx(F.col(m).cast("double"), probs, QUANTILE_ACCURACY).alias(m)
            for m in ("recency", "frequency", "monetary")
        ]
    ).first()
    return {m: [float(v) for v in (row[m] or [0.0] * 4)] for m in ("recency", "frequency", "monetary")}


def approx_rfm_scores(metrics: DataFrame) -> DataFrame:
    """RFM scores from approximate edges; equal edges are allowed."""
    edges = approx_quintile_edges(metrics)
    scored = metrics.select(
        *metrics.columns,
        (F.lit(6) - bin_of(F.col("recency"), edges["recency"])).alias("r_score"),
        bin_of(F.col("frequency"), edges["frequency"]).alias("f_score"),
        bin_of(F.col("monetary"), edges["monetary"]).alias("m_score"),
    )
    return scored.withColumn(
        "rfm_score",
        F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]),
    )


def approx_spend_percentiles(metrics: DataFrame) -> DataFrame:
    """percentile (1..99), approx_monetary: a spend value near each percentile rank."""
    probs = [p / 100.0 for p in range(1, 100)]
    values = metrics.agg(F.percentile_approx("monetary", probs, QUANTILE_ACCURACY).alias("v"))
    return values.select(F.posexplode("v").alias("i", "approx_monetary")).select(
        (F.col("i") + 1).cast("int").alias("percentile"), "approx_monetary"
    )


def approx_top_items(items: DataFrame, n: int = 30, tracked: int = 10_000) -> DataFrame:
    """rank, item_name, approx_lines from a summary that tracks at most ``tracked`` names.

    Every line is read. The summaries of the partitions merge in bounded
    memory; counts are exact as long as there are no more names than that.
    """
    top = items.where(F.col("item_name").isNotNull()).agg(
        F.expr(f"approx_top_k(item_name, {n}, {tracked})").alias("top")
    )
    return top.select(F.posexplode("top").alias("i", "found")).select(
        (F.col("i") + 1).cast("int").alias("rank"),
        F.col("found.item").alias("item_name"),
        F.col("found.count").cast("bigint").alias("approx_lines"),
    )
