import os

import duckdb
import pytest

from tillscope.operators import quality, warehouse
from tillscope.plans import reports

RAW = ["raw_sales", "raw_customer", "raw_time", "raw_item", "raw_store", "raw_payment"]


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(sf_dir):
    c = duckdb.connect()
    for t in RAW:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return c


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _sql(con, sql):
    return sorted(tuple(r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize(
    "name, sql",
    [
        ("dim_store", warehouse.DIM_STORE_SQL),
        ("dim_payments", warehouse.DIM_PAYMENTS_SQL),
        ("dim_item", warehouse.DIM_ITEM_SQL),
        ("sales_redelivery_audit", quality.SALES_REDELIVERY_AUDIT_SQL),
    ],
)
def test_report_equals_reference_sql(spark, sf_dir, con, name, sql):
    assert _rows(getattr(reports, name)(spark, sf_dir)) == _sql(con, sql)


def test_key_audit_equals_reference_sql(spark, sf_dir, con):
    got = sorted((r["table_name"], r["id"], r["n"], r["n_distinct"]) for r in reports.unique_key_violations(spark, sf_dir).collect())
    assert got == _sql(con, quality.UNIQUE_KEY_VIOLATIONS_SQL)
