"""Whole jobs: the warehouse build, the weekly refresh and the dashboard exports.

Each job is one Spark application step that either completes or raises:
errors propagate, so a scheduler never sees success after a failure. Writes
replace earlier results (tables are overwritten, not appended to), so a
second run over the same input gives the same tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import basket, flat, quality, revenue, rfm
from ..sources import sinks
from ..sources.kept import keep_table
from . import reports
from .star import Star, forget_star, load_star, star_as_of

# Loads before this instant make the past warehouse of warehouse_as_of.
PAST_LOADS = _dt.datetime(2021, 7, 1, 0, 0)

# Pass-through views the dashboard reads, and the table each one shows.
REPORTING_VIEWS = {
    "fact_sales_view": "fact_sales",
    "dim_store_view": "dim_store",
    "dim_item_view": "dim_item",
    "dim_customer_view": "dim_customer_region",
}


def _counts(spark: SparkSession, rows: list[tuple[str, DataFrame]], name_col: str, count_col: str) -> DataFrame:
    data = [(name, int(df.count())) for name, df in rows]
    return spark.createDataFrame(data, f"{name_col} string, {count_col} bigint")


def publish_reporting_views(spark: SparkSession) -> list[tuple[str, DataFrame]]:
    """Create or replace the four pass-through views over the written tables."""
    out = []
    for view, table in REPORTING_VIEWS.items():
        out.append((view, sinks.publish_table_view(spark, table, view)))
    return out


def reporting_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    """view_name, row_count of the four reporting views, over freshly written tables."""
    star = load_star(spark, raw_dir)
    sinks.replace_table(star.fact, "fact_sales")
    sinks.replace_table(star.dims["dim_store"], "dim_store")
    sinks.replace_table(star.dims["dim_item"], "dim_item")
    sinks.replace_table(star.dim_customer_region, "dim_customer_region")
    return _counts(spark, publish_reporting_views(spark), "view_name", "row_count")


def write_warehouse(star: Star, namespace: str | None = None) -> list[tuple[str, DataFrame]]:
    """Write the dimensions, the fact and the tables derived from it, in ``namespace`` if one is given."""
    tables = {name: star.dims[name] for name in ["dim_customer", "dim_time", "dim_item", "dim_store", "dim_payments"]}
    tables |= {
        "fact_sales": star.fact,
        "dim_customer_region": star.dim_customer_region,
        "fact_sales_region_agg": revenue.revenue_by_region(star.valid),
    }
    place = f"{namespace}." if namespace else ""
    return [(name, sinks.replace_table(df, place + name)) for name, df in tables.items()]


def warehouse_as_of(spark: SparkSession, raw_dir: str, as_of: _dt.datetime = PAST_LOADS) -> DataFrame:
    """Weekly orders and revenue as a warehouse built at ``as_of`` shows them, beside today's.

    Both warehouses are written, to the namespaces ``warehouse_then`` and
    ``warehouse_now``; neither touches the other or the default one. Returns
    ``week``, ``orders_then``, ``revenue_then``, ``orders_now`` and
    ``revenue_now``; a week that one of them lacks has nulls there. Late sales
    only add orders, but they can lower revenue, as some are returns.
    """
    now = load_star(spark, raw_dir)
    weeks = []
    for when, star in [("then", star_as_of(now, as_of)), ("now", now)]:
        write_warehouse(star, f"warehouse_{when}")
        summary = sinks.replace_table(revenue.weekly_sales_summary(star.valid), f"warehouse_{when}.weekly_sales_summary")
        weeks.append(summary.toDF("week", f"orders_{when}", f"revenue_{when}"))
    return weeks[0].join(weeks[1], "week", "full")


def warehouse_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """object_name, row_count of every table and view the build writes.

    Stages the six raw tables with their declared types, audits key and
    foreign-key violations (kept as tables, not fatal: offending rows are left out),
    writes the five dimensions and the fact, the region aggregate and the
    customer-region table, and publishes the reporting views. The star is
    rebuilt from the raw files on every run.
    """
    forget_star(spark, raw_dir)
    star = load_star(spark, raw_dir)
    sinks.replace_table(quality.unique_key_violations(star.raw), "unique_key_violations")
    sinks.replace_table(quality.foreign_key_violations(star.judged), "foreign_key_violations")

    written = write_warehouse(star)
    views = [
        ("calendar_view", flat.calendar_view(star.dims["dim_time"])),
        ("sales_daily", revenue.sales_daily(star.valid)),
        ("dim_region", revenue.dim_region(star.dims["dim_store"])),
        ("customer_first_purchase", revenue.customer_first_purchase(star.valid)),
        (
            "customer_rfm_final",
            rfm.customer_rfm_final(reports.rfm_table_of(star), spark.table("dim_customer_region")),
        ),
    ]
    for name, df in views:
        written.append((name, sinks.publish_view(df, name)))
    written += publish_reporting_views(spark)
    return _counts(spark, written, "object_name", "row_count")


def weekly_refresh(spark: SparkSession, raw_dir: str, export_dir: str | None = None) -> DataFrame:
    """dataset, row_count for the three datasets the weekly batch replaces.

    Recomputes customer regions, RFM scores, basket rules over the 30 top
    items and the weekly sales summary from the full history, replaces the
    three tables and writes the three CSV exports. Any failure raises.
    """
    forget_star(spark, raw_dir)
    star = load_star(spark, raw_dir)
    computed = {
        "rfm_customer_scores": reports.rfm_table_of(star),
        "market_basket_rules": basket.market_basket_rules(reports.strong_rules_of(star, 30)),
        "weekly_sales_summary": revenue.weekly_sales_summary(star.valid),
    }
    # Nothing is replaced before all three are ready, so a failure leaves last week's tables.
    ready = {name: keep_table(df, f"new-{name}") for name, df in computed.items()}
    outputs = [(name, sinks.replace_table(df, name)) for name, df in ready.items()]
    for name, df in outputs:
        sinks.export_csv(df, name, export_dir)
    return _counts(spark, outputs, "dataset", "row_count")


EXPORT_SCHEMAS = {
    "rfm_customer_scores": "customer_id STRING, recency BIGINT, frequency BIGINT, monetary DECIMAL(20,2), "
    "r_score INT, f_score INT, m_score INT, rfm_score STRING, segment STRING, region STRING",
    "market_basket_rules": "antecedents STRING, consequents STRING, support DOUBLE, confidence DOUBLE, lift DOUBLE",
    "weekly_sales_summary": "week STRING, total_orders BIGINT, total_revenue DECIMAL(20,2)",
    "cohort_analysis": "cohort_month STRING, cohort_index INT, active_customers BIGINT",
    "clv_output": "customer_id STRING, frequency BIGINT, recency INT, T INT, monetary_value DOUBLE, "
    "predicted_purchases_30days DOUBLE, clv DOUBLE",
}


def publish_csv_exports(spark: SparkSession, raw_dir: str, export_dir: str | None = None) -> DataFrame:
    """dataset, row_count of the five published datasets, each exported as CSV.

    The count is taken from the file read back with the dataset's schema, so
    it reports what the dashboard will load.
    """
    star = load_star(spark, raw_dir)
    datasets = {
        "rfm_customer_scores": reports.rfm_table_of(star),
        "market_basket_rules": basket.market_basket_rules(reports.strong_rules_of(star, 30)),
        "weekly_sales_summary": revenue.weekly_sales_summary(star.valid),
        "cohort_analysis": reports.cohorts_of(star),
        "clv_output": reports.clv_output_of(star),
    }
    rows = []
    for name, df in datasets.items():
        path = sinks.export_csv(df, name, export_dir)
        back = sinks.read_csv_export(spark, path, _schema(spark, EXPORT_SCHEMAS[name]))
        rows.append((name, back))
    return _counts(spark, rows, "dataset", "row_count")


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema

