"""Everything known about each customer in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def favourite(counts: DataFrame, value: str, count: str) -> DataFrame:
    """customer_id and the ``value`` with the highest ``count``; of equal ones the smallest in binary order."""
    best = F.min(F.struct((-F.col(count)).alias("n"), F.col(value).alias("value")))
    return counts.groupBy("customer_id").agg(best.alias("best")).select("customer_id", F.col("best.value").alias(f"favourite_{value}"))


def purchase_history(sales: DataFrame) -> DataFrame:
    """First and last purchase, orders, revenue and favourites of each customer with a sale.

    Lines are summed up for each order before customers are put together, so one
    with very many lines is spread over all tasks until then.
    """
    orders = sales.groupBy("customer_id", "order_id", "store_id").agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"), F.sum("total_price").alias("revenue")
    )
    totals = orders.groupBy("customer_id").agg(
        F.min("first").alias("first_purchase"),
        F.max("last").alias("last_purchase"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )
    distinct = sales.select("customer_id", "order_id").distinct().groupBy("customer_id").agg(F.count("order_id").alias("orders"))
    stores = orders.groupBy("customer_id", F.col("store_id").alias("store")).agg(F.count("order_id").alias("n"))
    categories = sales.where("category is not null").groupBy("customer_id", "category").agg(F.count("*").alias("n"))
    return (
        totals.join(distinct, "customer_id")
        .join(favourite(stores, "store", "n"), "customer_id")
        .join(favourite(categories, "category", "n"), "customer_id", "left")
    )


def customer_profile(dim_customer: DataFrame, sales: DataFrame, rfm: DataFrame, clv: DataFrame) -> DataFrame:
    """One row for each row of ``dim_customer``: details, region, segment, lifetime value and purchase history.

    Customers without sales have no orders, no revenue, and nulls in all other
    columns after ``contact``.
    """
    return (
        dim_customer.join(purchase_history(sales), "customer_id", "left")
        .join(rfm.select("customer_id", "region", "segment"), "customer_id", "left")
        .join(clv.select("customer_id", "clv"), "customer_id", "left")
        .select(
            "customer_id", "customer_name", "contact", "region", "segment", "clv", "first_purchase", "last_purchase",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
            "favourite_category",
            "favourite_store",
        )
    )
