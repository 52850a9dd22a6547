import os

import duckdb
import pytest

from tillscope.plans import reports


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_revenue_agrees_across_reports(spark, sf_dir):
    kpi = reports.kpi_summary(spark, sf_dir).first()["total_revenue"]
    weekly = sum(r["total_revenue"] for r in reports.weekly_sales_summary(spark, sf_dir).collect())
    rfm_total = sum(r["monetary"] for r in reports.rfm_customer_scores(spark, sf_dir).collect())
    regions = sum(r["total_revenue"] or 0 for r in reports.revenue_by_region(spark, sf_dir).collect())
    assert kpi == weekly == rfm_total == regions


def test_fact_plus_quarantine_is_every_raw_row(spark, sf_dir):
    raw = duckdb.sql(f"select count(*) from '{sf_dir}/raw_sales.parquet'").fetchall()[0][0]
    fact = reports.fact_sales(spark, sf_dir).count()
    quarantine = reports.sales_quarantine(spark, sf_dir).count()
    assert fact + quarantine == raw


def test_store_dimension_matches_duckdb(spark, sf_dir):
    sql = f"""
        with d as (select distinct * from '{sf_dir}/raw_store.parquet'),
        ok as (select * from d where store_id in (select store_id from d group by 1 having count(*) = 1))
        select row_number() over (order by store_id) as store_key, store_id, region from ok
    """
    want = sorted(tuple(r) for r in duckdb.sql(sql).fetchall())
    got = sorted((r["store_key"], r["store_id"], r["region"]) for r in reports.dim_store(spark, sf_dir).collect())
    assert got == want


def test_cohort_sizes_sum_to_purchasing_customers(spark, sf_dir):
    rows = reports.cohort_retention(spark, sf_dir).collect()
    assert all(r["retention_pct"] == 100.0 for r in rows if r["cohort_index"] == 1)
    sizes = sum(r["active_customers"] for r in rows if r["cohort_index"] == 1)
    assert sizes == reports.rfm_metrics(spark, sf_dir).count()


