"""Flat frames over the valid sales, and the latest-region rule.

All of them are projections of the wide valid-sales frame, so none re-joins
the fact to the large customer or time dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Full English month names, January first, for calendar slicers.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def latest_first_order(ts_col: str, region_col: str):
    """A struct whose minimum is the latest time, then a non-null, then the smallest region."""
    since_epoch = F.col(ts_col) - F.expr(_EPOCH)
    return F.struct(
        (-since_epoch).alias("t"),
        F.col(region_col).isNull().alias("n"),
        F.col(region_col).alias("r"),
    )


def customer_region(valid: DataFrame) -> DataFrame:
    """customer_id, region: the store region of each customer's latest valid sale.

    Ties at the latest time go to the smallest region in binary order, nulls
    last. The latest time in each region comes first, by an aggregation that
    hashes and combines on the map side; the pick is made among these few rows.
    """
    latest = valid.groupBy("customer_id", "region").agg(F.max("order_date").alias("order_date"))
    pick = F.min(latest_first_order("order_date", "region")).alias("pick")
    return latest.groupBy("customer_id").agg(pick).select("customer_id", F.col("pick.r").alias("region"))


def dim_customer_region(dim_customer: DataFrame, regions: DataFrame) -> DataFrame:
    """customer_key, customer_id, customer_name, contact, region for purchasing customers."""
    return dim_customer.join(regions, "customer_id", "inner").select(
        "customer_key", "customer_id", "customer_name", "contact", "region"
    )


def customer_transactions(valid: DataFrame) -> DataFrame:
    """customer_id, order_id, order_date (parsed sale time), total_price per valid line."""
    return valid.select("customer_id", "order_id", "order_date", "total_price")


def sales_with_region(valid: DataFrame, regions: DataFrame) -> DataFrame:
    """customer_transactions plus each customer's current region (not the line's store region).

    A join of every line with a customers-sized table; a hot customer is
    split by adaptive skew-join handling rather than sent to one task.
    """
    lines = valid.select("customer_id", "order_id", "order_date", "total_price")
    cur = regions.select("customer_id", F.col("region").alias("current_region"))
    return lines.join(cur, "customer_id", "left").select(
        "customer_id", F.col("current_region").alias("region"), "order_id", "order_date", "total_price"
    )


def customer_items(valid: DataFrame) -> DataFrame:
    """customer_id, item_name per valid line; names exactly as stored, nulls kept."""
    return valid.select("customer_id", "item_name")


def calendar_view(dim_time: DataFrame) -> DataFrame:
    """time_key, date, year, month, month_name, quarter derived from the parsed time."""
    day = F.to_date("date_time")
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return dim_time.select(
        "time_key",
        day.alias("date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.element_at(names, F.month(day)).alias("month_name"),
        F.quarter(day).alias("quarter"),
    )
