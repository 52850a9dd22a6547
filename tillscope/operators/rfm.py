"""RFM segmentation: recency, frequency and monetary value per customer.

* recency: whole 24-hour periods from the customer's latest sale to the
  reference instant (latest sale overall plus one day), so at least 1;
* frequency: number of sale lines with an order id (not orders);
* monetary: total spend, returns included.

Scores are quintile bins on exact, linearly interpolated quantile *values*
(not equal-count tiles): bin = 1 + number of inner edges strictly below the
value, so equal values always share a score. Recency is reversed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import local_time, whole_days_between
from ..functions.quantiles import exact_quantiles

QUINTILE_PROBS = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]

# Segment names in rule order, as the published dashboard uses them.
CHAMPION, LOYAL, HIBERNATING, POTENTIAL = "Champion", "Loyal", "Hibernating", "Potential"

RFM_COLUMNS = [
    "customer_id", "recency", "frequency", "monetary",
    "r_score", "f_score", "m_score", "rfm_score",
]


class DuplicateEdgesError(ValueError):
    """Two quantile edges of a measure coincide, so quintile bins are not defined."""


def rfm_reference_date(sales: DataFrame) -> DataFrame:
    """reference_date: latest sale time plus exactly 24 hours (one row)."""
    return sales.agg(
        (F.max("order_date") + F.make_dt_interval(F.lit(1))).alias("reference_date")
    )


def rfm_metrics(sales: DataFrame, reference: _dt.datetime | None = None) -> DataFrame:
    """customer_id, recency, frequency, monetary from a frame of sale lines.

    One aggregation by customer with map-side partial results; the reference
    instant is the maximum of the per-customer maxima (one value).
    """
    per = sales.groupBy("customer_id").agg(
        F.max("order_date").alias("last_sale"),
        F.count("order_id").alias("frequency"),
        F.coalesce(F.sum("total_price"), F.lit(0).cast("decimal(20,2)")).alias("monetary"),
    )
    if reference is None:
        top = per.agg(F.max("last_sale")).first()[0]
        if top is None:
            return per.select(
                "customer_id", F.lit(None).cast("bigint").alias("recency"), "frequency", "monetary"
            ).limit(0)
        reference = top + _dt.timedelta(days=1)
    ref = local_time(reference)
    return per.select(
        "customer_id",
        whole_days_between(F.col("last_sale"), ref).alias("recency"),
        "frequency",
        "monetary",
    )


def quintile_edges(metrics: DataFrame) -> dict[str, list[float]]:
    """The six exact quantile edges (0, .2, ..., 1) of recency, frequency and monetary."""
    long = metrics.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("m"), F.col(m).cast("double").alias("v"))
                    for m in ("recency", "frequency", "monetary")
                ]
            )
        ).alias("p")
    ).select("p.m", "p.v")
    _, edges = exact_quantiles(long, "m", "v", QUINTILE_PROBS)
    return edges


def bin_of(value, inner_edges: list[float]):
    """1 + number of inner edges strictly below ``value`` (compared as doubles)."""
    v = value.cast("double")
    total = F.lit(1)
    for e in inner_edges:
        total = total + F.when(F.lit(float(e)) < v, 1).otherwise(0)
    return total


def check_edges(edges: dict[str, list[float]]) -> None:
    for measure, es in edges.items():
        if len(set(es)) < len(es):
            raise DuplicateEdgesError(
                f"quantile edges of {measure} are not distinct: {es}; quintile bins are undefined"
            )


def rfm_scores(
    metrics: DataFrame,
    edges: dict[str, list[float]] | None = None,
    on_duplicate_edges: str = "raise",
) -> DataFrame:
    """Add r_score, f_score, m_score (1 to 5) and the three-digit rfm_score text.

    ``on_duplicate_edges='raise'`` fails naming the measure when two of its six
    edges coincide; ``'keep'`` applies the rule anyway and leaves scores unused.
    """
    if edges is None:
        edges = quintile_edges(metrics)
    if not edges:
        edges = {m: [0.0] * 6 for m in ("recency", "frequency", "monetary")}
    elif on_duplicate_edges == "raise":
        check_edges(edges)
    scored = metrics.select(
        *metrics.columns,
        (F.lit(6) - bin_of(F.col("recency"), edges["recency"][1:5])).alias("r_score"),
        bin_of(F.col("frequency"), edges["frequency"][1:5]).alias("f_score"),
        bin_of(F.col("monetary"), edges["monetary"][1:5]).alias("m_score"),
    )
    return scored.withColumn(
        "rfm_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
        ),
    )


def segment_of(r, f, m):
    """The first matching rule: Champion, Loyal, Hibernating, else Potential."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit(CHAMPION))
        .when((r >= 3) & (f >= 3), F.lit(LOYAL))
        .when(r >= 2, F.lit(HIBERNATING))
        .otherwise(F.lit(POTENTIAL))
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    return scores.withColumn("segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def rfm_customer_scores(scores: DataFrame, regions: DataFrame) -> DataFrame:
    """RFM columns plus segment and the customer's current region (left join)."""
    seg = rfm_segments(scores)
    return seg.join(regions.select("customer_id", "region"), "customer_id", "left").select(
        *RFM_COLUMNS, "segment", "region"
    )


def customer_rfm_final(rfm: DataFrame, customer_region_table: DataFrame) -> DataFrame:
    """RFM rows with a customer region row (inner match), region from that table."""
    return rfm.drop("region").join(
        customer_region_table.select("customer_id", "region"), "customer_id", "inner"
    ).select(*RFM_COLUMNS, "segment", "region")


def _mean_spend() -> Column:
    """The mean of ``monetary`` from its exact sum; the mean of decimals would be cut to six places."""
    return F.sum("monetary").cast("double") / F.count("monetary")


def segment_avg_monetary(rfm: DataFrame) -> DataFrame:
    """segment, avg_monetary, highest first."""
    return (
        rfm.groupBy("segment")
        .agg(_mean_spend().alias("avg_monetary"))
        .orderBy(F.desc("avg_monetary"), "segment")
    )


def segment_profile(rfm: DataFrame) -> DataFrame:
    """segment, monetary_mean, monetary_sum, frequency_mean, recency_mean, rounded half-even."""
    return rfm.groupBy("segment").agg(
        F.bround(_mean_spend(), 2).alias("monetary_mean"),
        F.bround(F.sum("monetary").cast("double"), 2).alias("monetary_sum"),
        F.bround(F.avg(F.col("frequency").cast("double")), 2).alias("frequency_mean"),
        F.bround(F.avg(F.col("recency").cast("double")), 2).alias("recency_mean"),
    )


def top_customers(rfm: DataFrame, n: int = 10) -> DataFrame:
    """rank, customer_id, monetary, segment, region of the ``n`` highest spenders.

    ``orderBy().limit()`` is a distributed top-k; only ``n`` rows are ranked.
    """
    top = rfm.orderBy(F.desc("monetary"), F.asc("customer_id")).limit(n)
    w = Window.orderBy(F.desc("monetary"), F.asc("customer_id"))
    return top.select(
        F.row_number().over(w).alias("rank"), "customer_id", "monetary", "segment", "region"
    )


def segment_revenue_share(rfm: DataFrame) -> DataFrame:
    """segment, share_pct of total monetary (unrounded, null when the total is 0)."""
    seg = rfm.groupBy("segment").agg(F.sum("monetary").alias("m"))
    total = F.sum("m").over(Window.partitionBy())
    return seg.select(
        "segment",
        F.when(total != 0, F.col("m").cast("double") / total.cast("double") * 100.0).alias("share_pct"),
    )


def segment_counts(rfm: DataFrame) -> DataFrame:
    """segment, customers."""
    return rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))


def churn_risk_by_region(rfm: DataFrame, max_r_score: int = 2) -> DataFrame:
    """region, customers, at_risk (r_score <= max_r_score), at_risk_pct."""
    return rfm.groupBy("region").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("r_score") <= max_r_score).alias("at_risk"),
    ).withColumn("at_risk_pct", F.col("at_risk").cast("double") / F.col("customers").cast("double") * 100.0)


def segment_region_matrix(rfm: DataFrame) -> DataFrame:
    """segment, region, customers, monetary, region_share_pct of the region's customers."""
    cells = rfm.groupBy("segment", "region").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("monetary")
    )
    region_total = F.sum("customers").over(Window.partitionBy("region"))
    return cells.withColumn(
        "region_share_pct", F.col("customers").cast("double") / region_total.cast("double") * 100.0
    )


def rfm_score_distribution(rfm: DataFrame) -> DataFrame:
    """rfm_score, segment, customers, monetary for every score code that occurs."""
    return rfm.groupBy("rfm_score", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("monetary")
    )


def segments_of(sales: DataFrame) -> DataFrame:
    """customer_id, segment computed over ``sales`` with its own reference and edges."""
    return rfm_segments(rfm_scores(rfm_metrics(sales).checkpoint(eager=True))).select(
        "customer_id", "segment"
    )


def rfm_segment_migration(sales: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """from_segment, to_segment, customers: segments before ``cutoff`` against now."""
    before = segments_of(sales.where(F.col("order_date") < local_time(cutoff)))
    now = segments_of(sales)
    return (
        now.withColumnRenamed("segment", "to_segment")
        .join(before.withColumnRenamed("segment", "from_segment"), "customer_id", "left")
        .groupBy("from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
