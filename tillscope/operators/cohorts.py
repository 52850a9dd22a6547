"""Cohort retention: customers grouped by the month of their first purchase.

``cohort_index`` is 1 for the first month, 12*(year difference) + (month
difference) + 1 after that, so cohorts cross year ends correctly. A month
without activity has no row (not zero), and counts can rise again because
customers come back.

Counting distinct active customers per cell only needs the distinct
(customer, month) pairs, which are at most one per customer and month; the
per-customer first month is a window over those pairs, bounded by the number
of months, however many lines a customer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_label, month_start
from ..sources.kept import keep_table


def _index(order_month, cohort_month):
    return (
        (F.year(order_month) - F.year(cohort_month)) * 12
        + (F.month(order_month) - F.month(cohort_month))
        + 1
    ).cast("int")


def active_months(tx: DataFrame) -> DataFrame:
    """Distinct customer_id, order_month pairs with cohort_month and cohort_index."""
    months = tx.select("customer_id", month_start(F.col("order_date")).alias("order_month")).distinct()
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    return months.withColumn("cohort_month", first).withColumn(
        "cohort_index", _index(F.col("order_month"), F.col("cohort_month"))
    )


def assign_cohorts(tx: DataFrame) -> DataFrame:
    """Each line plus order_month, cohort_month and cohort_index (lines kept, repeats too)."""
    # Kept as a table, so that the join of a customer with very many lines can be split.
    firsts = keep_table(
        tx.groupBy("customer_id").agg(F.min(month_start(F.col("order_date"))).alias("cohort_month")),
        "first-months",
    )
    return (
        tx.join(firsts, "customer_id", "left")
        .withColumn("order_month", month_start(F.col("order_date")))
        .select(
            "customer_id", "order_id", "order_date", "total_price", "order_month", "cohort_month",
            _index(F.col("order_month"), F.col("cohort_month")).alias("cohort_index"),
        )
    )


def cohort_counts(months: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Distinct active customers per (by..., cohort_month, cohort_index)."""
    keys = (by or []) + ["cohort_month", "cohort_index"]
    return months.groupBy(*keys).agg(F.count(F.lit(1)).alias("active_customers"))


def cohort_analysis(tx: DataFrame) -> DataFrame:
    """cohort_month (yyyy-MM), cohort_index, active_customers: the published dataset."""
    cells = cohort_counts(active_months(tx))
    return cells.select(
        month_label(F.col("cohort_month")).alias("cohort_month"), "cohort_index", "active_customers"
    )


def cohort_retention(cohorts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add cohort_size (active at index 1) and retention_pct = 100 * active / size.

    The window runs over the cohort table (cohorts x months), not the sales.
    """
    part = (by or []) + ["cohort_month"]
    size = F.max(F.when(F.col("cohort_index") == 1, F.col("active_customers"))).over(
        Window.partitionBy(*part)
    )
    return cohorts.withColumn("cohort_size", size).withColumn(
        "retention_pct",
        F.col("active_customers").cast("double") / F.col("cohort_size").cast("double") * 100.0,
    )


def cohort_matrix(cohorts: DataFrame, value: str = "active_customers") -> DataFrame:
    """One row per cohort, one column per cohort index (null where no activity)."""
    indexes = sorted(r[0] for r in cohorts.select("cohort_index").distinct().collect())
    return (
        cohorts.groupBy("cohort_month")
        .pivot("cohort_index", indexes)
        .agg(F.max(value))
        .orderBy("cohort_month")
    )


def cohort_revenue(assignments: DataFrame) -> DataFrame:
    """cohort_month, cohort_index, revenue, orders, revenue_per_customer."""
    cells = assignments.groupBy("cohort_month", "cohort_index").agg(
        F.coalesce(F.sum("total_price"), F.lit(0).cast("decimal(20,2)")).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    sizes = (
        assignments.where(F.col("cohort_index") == 1)
        .groupBy("cohort_month")
        .agg(F.count_distinct("customer_id").alias("size"))
    )
    return cells.join(sizes, "cohort_month", "left").select(
        month_label(F.col("cohort_month")).alias("cohort_month"),
        "cohort_index",
        "revenue",
        "orders",
        (F.col("revenue").cast("double") / F.col("size").cast("double")).alias("revenue_per_customer"),
    )


def cohort_retention_by_region(tx: DataFrame, regions: DataFrame) -> DataFrame:
    """region, cohort_month, cohort_index, active_customers, cohort_size, retention_pct."""
    months = active_months(tx).join(regions.select("customer_id", "region"), "customer_id", "left")
    cells = cohort_counts(months, by=["region"])
    out = cohort_retention(cells, by=["region"])
    return out.select(
        "region",
        month_label(F.col("cohort_month")).alias("cohort_month"),
        "cohort_index",
        "active_customers",
        "cohort_size",
        "retention_pct",
    )
