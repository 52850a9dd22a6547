"""Reports against plain SQL, over raw tables made up for this test with nulls, ties, repeats and unknown ids."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from tillscope.operators import access
from tillscope.plans import pipeline, reference_sql, reports
from tillscope.sources.raw import RAW_SCHEMAS

REPORTS = [
    "revenue_by_region", "revenue_by_year", "revenue_by_month", "sales_daily", "dim_region", "customer_first_purchase",
    "customer_transactions", "sales_with_region", "customer_items", "calendar_view", "dim_customer_region", "rfm_customer_scores",
    "segment_avg_monetary", "segment_profile", "top_customers", "segment_revenue_share", "segment_counts", "churn_risk_by_region",
    "user_region_revenue", "cohort_assignments", "cohort_analysis", "baskets",
    "repurchase_reminders", "revenue_change_drivers", "segment_long_term_revenue",
]


def _raw_tables():
    rng = random.Random(8)
    maybe = lambda value, share=0.03: None if rng.random() < share else value
    start = dt.datetime(2018, 3, 1)
    times = []
    for n in range(900):
        at = start + dt.timedelta(minutes=rng.randrange(60 * 24 * 1000) // 720 * 720)  # many sales at one time
        text = f"{at.day}-{at.month}-{at.year} {at.hour}:{at.minute}" if n % 3 else at.strftime("%d-%m-%Y %H:%M")
        times.append((f"T{n}", rng.choice([text] * 30 + [None, "", "31-02-2020 10:00", text + " "]), at.hour, at.day, 1, 1, maybe(at.month), 1, maybe(at.year)))
    times += times[:5] + [("T9", "01-01-2020 00:00", 0, 1, 1, 1, 1, 1, 2020)]
    customers = [(f"C{n}", maybe(f" Name {n % 50} "), maybe(f"{n}@x.test")) for n in range(160)]
    customers += customers[:4] + [("C7", "OTHER", None)]
    items = [(f"I{n}", ["tea", "Tea ", None, "salt", "rice & peas"][n] if n < 5 else f"item {n % 40}", maybe("food", 0.2), None, Decimal(n), None, None, "ea") for n in range(60)]
    stores = [(f"S{n}", [None, "EAST", "WEST", "West ", "NORTH"][n % 5], f"D{n % 3}", maybe(f"U{n}")) for n in range(15)]
    payments = [("P1", "cash", "None"), ("P2", "card", None), ("P2", "card", None), ("P3", "mobile", "x")]
    sales = []
    for n in range(2500):
        customer = "C0" if n % 3 == 0 else f"C{int(165 * rng.random() ** 2)}"
        time = rng.randrange(905)
        load = start + dt.timedelta(weeks=rng.randrange(100))
        ids = maybe(rng.choice(["P1", "P2", "P3"])), maybe(customer), maybe(f"T{time}"), maybe(f"I{rng.randrange(62)}"), maybe(f"S{rng.randrange(15)}")
        sales.append((f"O{n // 2}", *ids, maybe(1), "ea", Decimal(2), maybe(Decimal(rng.randrange(-200, 4000)) / 100), load))
    again = [(*row[:-1], row[-1] + dt.timedelta(weeks=rng.randrange(3))) for row in rng.sample(sales, 300)]
    grants = [("ann", "EAST"), ("ann", "EAST"), ("ann", "West "), ("bob", "ALL"), ("cy", "WEST"), ("cy", "NORTH")]
    return dict(zip(RAW_SCHEMAS, [sales + again, customers, times, items, stores, payments, grants], strict=True))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("raw"))
    for name, rows in _raw_tables().items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def sql(folder):
    con = duckdb.connect()
    for name in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet/*.parquet'")
    return lambda text: con.execute(text).fetchall()


def _counted(rows):
    return Counter(tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in row) for row in rows)


@pytest.mark.parametrize("name", REPORTS)
def test_report_equals_sql(spark, folder, sql, name):
    expected = sql(getattr(reference_sql, name.upper()))
    assert expected and _counted(getattr(reports, name)(spark, folder).collect()) == _counted(expected)


def test_matrices_hold_the_same_numbers(spark, folder, sql):
    lines = [(r["customer_id"], name, r[name]) for r in reports.basket_counts(spark, folder).collect() for name in r.asDict() if name != "customer_id"]
    assert _counted(row for row in lines if row[2]) == _counted(sql(reference_sql.BASKET_LINES))
    cells = [(r["cohort_month"], int(n), r[n]) for r in reports.cohort_matrix(spark, folder).collect() for n in r.asDict() if n != "cohort_month"]
    assert _counted(c for c in cells if c[2]) == _counted(sql(reference_sql.COHORT_ANALYSIS))


def test_readers_see_the_rows_of_their_regions(spark, folder):
    every, grants = reports.rfm_customer_scores(spark, folder), spark.read.parquet(f"{folder}/report_grants.parquet")
    for user, regions in {"ann": ["EAST", "West "], "bob": [], "nobody": [], "cy": ["WEST", "NORTH"]}.items():
        seen = access.rows_for_user(every, grants, user).collect()
        assert _counted(seen) == _counted(r for r in every.collect() if r["region"] in regions)
    joined = reports.customer_rfm_final(spark, folder).collect()
    assert _counted(joined) == _counted(every.collect())


def test_rules_are_published_as_exact_text(spark, folder):
    strong = reports.strong_rules(spark, folder).collect()
    text = lambda names: "[" + ",".join(f'"{n}"' for n in names) + "]"
    published = reports.market_basket_rules(spark, folder).collect()
    assert strong and _counted(published) == _counted((text(r[0]), text(r[1]), *r[2:]) for r in strong)


def test_reporting_views_show_their_tables(spark, folder):
    found = dict(map(tuple, pipeline.reporting_views(spark, folder).collect()))
    assert found == {view: spark.newSession().table(table).count() for view, table in pipeline.REPORTING_VIEWS.items()}
