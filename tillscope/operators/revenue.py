"""Revenue reports and dashboard aggregates over the valid sales.

Revenue is always the stored ``total_price``; never quantity times price.
Reports that come from the warehouse's SQL keep SQL's sum (null when every
value is null); dashboard figures report 0 instead. Every grouping here is a
hash aggregation with map-side partial sums, so a hot key is combined before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start, to_day, week_label, week_start


def _revenue_or_zero(col: str = "total_price"):
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(20,2)"))


def revenue_by_region(valid: DataFrame) -> DataFrame:
    """region, total_revenue: revenue per store region of each line (SQL sum)."""
    return valid.groupBy("region").agg(F.sum("total_price").alias("total_revenue"))


def revenue_by_year(valid: DataFrame) -> DataFrame:
    """year, revenue per delivered calendar year of the sale time record."""
    return valid.groupBy(F.col("t_year").alias("year")).agg(F.sum("total_price").alias("revenue"))


def revenue_by_month(valid: DataFrame) -> DataFrame:
    """month, total_revenue per delivered month of year, pooled across years."""
    return valid.groupBy(F.col("t_month").alias("month")).agg(
        F.sum("total_price").alias("total_revenue")
    )


def sales_daily(valid: DataFrame) -> DataFrame:
    """order_date, region, revenue per calendar date of the sale time and store region."""
    return valid.groupBy(to_day(F.col("order_date")).alias("order_date"), "region").agg(
        F.sum("total_price").alias("revenue")
    )


def dim_region(dim_store: DataFrame) -> DataFrame:
    """Distinct store regions, with or without sales; a null region is one row."""
    return dim_store.select("region").distinct()


def customer_first_purchase(valid: DataFrame) -> DataFrame:
    """customer_id, first_purchase_date: each purchasing customer's earliest sale time."""
    return valid.groupBy("customer_id").agg(F.min("order_date").alias("first_purchase_date"))


def weekly_sales_summary(sales: DataFrame) -> DataFrame:
    """week, total_orders, total_revenue per Monday-to-Sunday week with sales.

    ``total_orders`` counts distinct non-null order ids in the week, so an
    order whose lines fall in two weeks counts in both.
    """
    return (
        sales.groupBy(week_start(F.col("order_date")).alias("monday"))
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            _revenue_or_zero().alias("total_revenue"),
        )
        .select(week_label(F.col("monday")).alias("week"), "total_orders", "total_revenue")
    )


def kpi_summary(valid: DataFrame) -> DataFrame:
    """total_revenue, total_orders, total_customers, revenue_per_order (one row)."""
    agg = valid.agg(
        _revenue_or_zero().alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
    )
    return agg.withColumn(
        "revenue_per_order",
        F.when(
            F.col("total_orders") > 0,
            F.col("total_revenue").cast("double") / F.col("total_orders").cast("double"),
        ),
    )


def monthly_revenue_trend(valid: DataFrame) -> DataFrame:
    """month (first day), revenue, orders, customers per calendar month with sales."""
    return valid.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        _revenue_or_zero().alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def revenue_by_payment_type(valid: DataFrame) -> DataFrame:
    """payment_type, region, revenue, orders and share_pct of the region's revenue."""
    pairs = valid.groupBy("payment_type", "region").agg(
        _revenue_or_zero().alias("revenue"), F.count_distinct("order_id").alias("orders")
    )
    # The window runs over the aggregated pairs (types x regions), not the sales.
    region_total = F.sum("revenue").over(Window.partitionBy("region"))
    return pairs.withColumn(
        "share_pct",
        F.when(
            region_total != 0,
            F.col("revenue").cast("double") / region_total.cast("double") * 100.0,
        ),
    )


def revenue_by_category_region(valid: DataFrame) -> DataFrame:
    """category, region, revenue, units (returns count negative) and lines."""
    return valid.groupBy("category", "region").agg(
        _revenue_or_zero().alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_stores_by_region(valid: DataFrame, n: int = 10) -> DataFrame:
    """region, rank, store_id, revenue: the ``n`` highest-revenue stores per region.

    The rank window runs over per-store totals (bounded by the store master),
    and Spark keeps only the first ``n`` per region before the final sort.
    """
    stores = valid.groupBy("region", "store_id").agg(_revenue_or_zero().alias("revenue"))
    w = Window.partitionBy("region").orderBy(F.desc("revenue"), F.asc("store_id"))
    return (
        stores.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("region", "rank", "store_id", "revenue")
    )
