"""Row-level access for report readers, as data filters.

A reader sees the rows of the regions granted to them in ``report_grants``:
region text compares exactly, ``ALL`` is an ordinary region name rather than
a wildcard, a null region is never visible and a reader without grants sees
nothing. This shapes what a report shows; it does not enforce access.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .revenue import _revenue_or_zero


def user_regions(grants: DataFrame, user: str) -> DataFrame:
    """Distinct regions granted to ``user`` (exact name match)."""
    return grants.where(F.col("user_name") == F.lit(user)).select("region").distinct()


def rows_for_user(df: DataFrame, grants: DataFrame, user: str, column: str = "region") -> DataFrame:
    """Rows of ``df`` whose ``column`` equals a region granted to ``user``.

    A semi join against the reader's grants, so a
    repeated grant never repeats a row.
    """
    regions = user_regions(grants, user).withColumnRenamed("region", column)
    return df.join(regions, column, "left_semi").select(*df.columns)


def user_region_revenue(grants: DataFrame, region_revenue: DataFrame) -> DataFrame:
    """user_name, region, total_revenue for every distinct grant of a region with sales."""
    pairs = grants.select("user_name", "region").distinct()
    return pairs.join(region_revenue, "region", "inner").select("user_name", "region", "total_revenue")


def user_dashboard_kpis(grants: DataFrame, valid: DataFrame) -> DataFrame:
    """user_name, revenue, orders, customers over the sales of each reader's regions.

    Sales are summed up to one row for each region, order and customer before
    they meet the readers of the region. Readers whose grants match no sales
    still get a row.
    """
    pairs = grants.select("user_name", "region").distinct()
    lines = valid.groupBy("region", "order_id", "customer_id").agg(F.sum("total_price").alias("total_price"))
    per_user = (
        lines.join(pairs, "region", "inner")
        .groupBy("user_name")
        .agg(
            _revenue_or_zero().alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    users = grants.select("user_name").distinct()
    return users.join(per_user, "user_name", "left").select(
        "user_name",
        F.coalesce("revenue", F.lit(0).cast("decimal(20,2)")).alias("revenue"),
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce("customers", F.lit(0).cast("bigint")).alias("customers"),
    )
