"""When each customer is due to buy an item again, from the customer's own rhythm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import to_day


def repurchase_reminders(sales: DataFrame, min_days: int = 3) -> DataFrame:
    """One row for each customer and item name bought on at least ``min_days`` dates.

    ``usual_gap`` is the median number of days between one purchase day and the
    next; ``due_date`` lies that many after the last, half a day rounded up.
    Returns (negative quantities) and lines without an item name do not count.

    Lines are reduced to purchase days before they are put in order, so a customer
    with very many lines has at most one row for each item and date by then.
    """
    days = (
        sales.where("item_name is not null and coalesce(quantity, 0) >= 0")
        .select("customer_id", "item_name", to_day(F.col("order_date")).alias("day"))
        .distinct()
    )
    before = F.lag("day").over(Window.partitionBy("customer_id", "item_name").orderBy("day"))
    rhythm = (
        days.withColumn("gap", F.date_diff("day", before))
        .groupBy("customer_id", "item_name")
        .agg(
            F.count("*").alias("purchase_days"),
            F.max("day").alias("last_purchase"),
            F.percentile("gap", F.lit(0.5)).alias("usual_gap"),
        )
        .where(F.col("purchase_days") >= min_days)
    )
    rounded = F.floor(F.col("usual_gap") + 0.5).cast("int")
    return rhythm.withColumn("due_date", F.date_add("last_purchase", rounded))
