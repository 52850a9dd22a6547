"""Churn, drill-down and recommendations on sales made up for these tests."""

import datetime as dt
import random
from decimal import Decimal
from itertools import product

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tillscope.operators import churn, drilldown, recommend
from tillscope.plans import pipeline, reports

SALES = (
    "order_id string, customer_id string, order_date timestamp_ntz, total_price decimal(10,2), "
    "region string, district string, upazila string, category string"
)


def test_drilldown_equals_grouping_at_every_level(spark):
    rng = random.Random(2)
    pick = lambda *values: rng.choice(values)
    rows = []
    for n in range(400):
        day = dt.datetime(pick(2019, 2020), rng.randrange(1, 13), 1 + n % 28, 23, 59)
        place = pick(("N", "D1", "U1"), ("N", "D1", None), ("N", None, "U1"), ("S", "D1", "U1"), (None, None, None))
        rows.append((f"O{rng.randrange(150)}", pick("A", "B", "hot", "hot", "hot"), day, pick(None, Decimal(5), Decimal(-2), Decimal(7)), *place, pick("x", "x ", None)))
    expected = {}
    for row in rows:
        order, customer, day, price, *place, category = row
        periods = [None, day.date().replace(month=1, day=1), day.date().replace(month=(day.month - 1) // 3 * 3 + 1, day=1), day.date().replace(day=1)]
        for p, t, c in product(range(4), range(4), range(2)):
            own = (["all", *drilldown.PLACES][p], *(place[:p] + [None] * (3 - p)), ["all", *drilldown.PERIODS][t], periods[t])
            revenue, orders, customers = expected.setdefault((*own, ["all", "category"][c], category if c else None), ([], set(), set()))
            revenue.append(price or 0)
            orders.add(order)
            customers.add(customer)
    found = drilldown.sales_drilldown(spark.createDataFrame(rows, SALES)).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:8]: tuple(r)[8:] for r in found} == {k: (sum(r), len(o), len(c)) for k, (r, o, c) in expected.items()}
    assert drilldown.sales_drilldown(spark.createDataFrame([], SALES)).count() == 0


def test_drilldown_lifts_sums_of_cells_but_no_orders_or_customers(spark):
    plan = drilldown.sales_drilldown(spark.createDataFrame([], SALES))._jdf.queryExecution().analyzed().toString()
    lifted = [line for line in plan.splitlines() if "Generate " in line]
    assert len(lifted) == 1 and "order_id" not in lifted[0] and "customer_id" not in lifted[0]


def test_every_fitting_rule_recommends(spark):
    rng, names = random.Random(4), ["tea", "Tea ", "salt", "rice", "soap"]
    draw = lambda low, high: tuple(sorted(rng.sample(names, rng.randint(low, high))))
    baskets = [(f"C{n}", list(draw(1, 5))) for n in range(60)]
    sides = [(draw(1, 2), draw(1, 2)) for _ in range(12)]
    rules = [(list(a), list(c), rng.choice([0.6, 0.75, 2 / 3])) for a, c in sides if not {*a} & {*c}]
    expected = []
    for customer, items in baskets:
        offers = {}
        for a, c, confidence in rules:
            for item in c:
                if {*a} <= {*items} and item not in items:
                    offers[item] = max(confidence, offers.get(item, 0))
        ranked = sorted(offers.items(), key=lambda offer: (-offer[1], offer[0]))
        expected += [(customer, item, n, confidence) for n, (item, confidence) in enumerate(ranked, start=1)]
    found = recommend.basket_recommendations(
        spark.createDataFrame(baskets, "customer_id string, items array<string>"),
        spark.createDataFrame(rules, "antecedents array<string>, consequents array<string>, confidence double"),
        names,
    )
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_churn_is_predicted_from_the_past_alone(spark):
    rng, rows = random.Random(6), []
    for n in range(700):  # half of the customers stop one day, the others buy on
        day, end = dt.datetime(2020, 1, 1) + dt.timedelta(days=rng.randrange(200)), rng.choice([300, 450, 600, 2000, 2000, 2000])
        gap = rng.randrange(5, 40)
        while day < dt.datetime(2020, 1, 1) + dt.timedelta(days=min(end, 800)):
            rows.append((f"C{n}", day, 10))
            day += dt.timedelta(days=rng.randrange(1, 2 * gap))
    sales = spark.createDataFrame(rows, "customer_id string, order_date timestamp_ntz, total_price int")
    as_of = dt.date(2021, 7, 1)
    predicted, model = churn.predict_churn(sales, as_of)
    found = {r[0]: r[1:] for r in predicted.collect()}
    bought = lambda start, end: {c for c, day, _ in rows if start <= (day.date() - as_of).days < end}
    assert found.keys() == bought(-365, 0)
    assert {c for c, (_, gone) in found.items() if not gone} == found.keys() & bought(0, 90)
    gone, stay = ([p for p, own in found.values() if own == kind] for kind in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in gone for b in stay) > 0.75 * len(gone) * len(stay)
    past, _ = churn.predict_churn(sales.where(F.col("order_date") < F.lit("2021-07-01").cast("timestamp_ntz")), as_of)
    assert {r[0]: r[1] for r in past.collect()} == pytest.approx({c: p for c, (p, _) in found.items()}, abs=1e-6)
    nobody_before, none = churn.predict_churn(sales.where("customer_id = 'C1'"), dt.date(2020, 1, 2))
    assert none is None and nobody_before.count() <= 1


def test_jobs_keep_the_model_and_both_warehouses(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    predicted = {r[0]: r[1] for r in reports.churn_prediction(spark, folder).collect()}
    saved = PipelineModel.load(spark.table("churn_model").first()["path"])
    assert len(predicted) > 10 and saved.stages[-1].numFeatures == len(churn.FEATURES)

    pipeline.warehouse_build(spark, folder)
    count = spark.table("fact_sales").count()
    for _ in range(2):  # a rerun replaces
        weeks = pipeline.warehouse_as_of(spark, folder).collect()
    then, now = spark.table("warehouse_then.fact_sales"), spark.table("warehouse_now.fact_sales")
    assert spark.table("fact_sales").count() == now.count() == count
    assert 0 < then.count() < count and then.exceptAll(now).count() == 0
    assert len({r["week"] for r in weeks}) == len(weeks)
    assert all((r["orders_then"] or 0) <= r["orders_now"] for r in weeks)
    assert any(r["orders_then"] is None for r in weeks)
