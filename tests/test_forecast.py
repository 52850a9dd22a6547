"""The revenue forecast on sales made up for these tests, and its quality on the sample tables."""

import datetime as dt
import math
import random
from decimal import Decimal

import duckdb
import pytest

from tillscope.operators import forecast
from tillscope.plans import reference_sql, reports
from tillscope.sources.raw import RAW_SCHEMAS

SALES = "region string, order_date timestamp_ntz, total_price decimal(10,2)"
MONDAY = dt.datetime(2021, 12, 20)


def _forecast(spark, rows):
    found = forecast.revenue_forecast(spark.createDataFrame(rows, SALES)).collect()
    assert len({(r["region"], r["week"]) for r in found}) == len(found)
    return {(r["region"], r["week"][:10]): (r["forecast"], r["actual"]) for r in found}


def test_later_sales_change_no_forecast_of_the_tested_weeks(spark):
    rng = random.Random(2)
    season = lambda n: 100 * (1.5 + math.sin(2 * math.pi * n / 52))
    rows = [(region, MONDAY - dt.timedelta(weeks=n, hours=-rng.randrange(150)), Decimal(round(season(n)))) for n in range(13, 200) for region in ("N", None)]
    late = [("N", MONDAY - dt.timedelta(weeks=n), Decimal(round(season(n)))) for n in range(13)] + [("new", MONDAY, Decimal(5)), ("N", MONDAY, None)]
    other = [("N", MONDAY, Decimal(900000))]
    first, second = _forecast(spark, rows + late), _forecast(spark, rows + other)
    assert len(first) == len(second) == 2 * 26
    weeks = [str((MONDAY + dt.timedelta(weeks=n)).date()) for n in range(-12, 14)]
    for n, week in enumerate(weeks):
        for region in ("N", None):
            assert first[region, week][0] >= 0 and (first[region, week][1] is None) == (n > 12)
            assert n > 12 or first[region, week][0] == second[region, week][0]
    assert first[None, weeks[3]][1] == 0
    for n, week in enumerate(weeks[:13]):  # the season is foreseen
        assert first["N", week][0] == pytest.approx(season(12 - n), rel=0.2)


def test_few_sales(spark):
    assert _forecast(spark, []) == {}
    assert _forecast(spark, [("N", MONDAY, Decimal(1))]) == {}
    old = _forecast(spark, [("N", MONDAY, Decimal(1)), ("N", MONDAY - dt.timedelta(weeks=20), Decimal(8))])
    assert len(old) == 26 and old["N", "2021-12-20"] == (1.0, Decimal(1))


def test_better_than_the_week_a_year_before(spark, data_dir):
    con = duckdb.connect()
    for name in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/sf0.01/{name}.parquet'")
    rows = con.execute(f"{reference_sql.SALES_STEPS} SELECT region, date_trunc('week', sold_at)::DATE, sum(total_price) FROM valid_sales GROUP BY ALL").fetchall()
    sold = {(region, day): float(revenue or 0) for region, day, revenue in rows}
    own = naive = 0.0
    for r in reports.revenue_forecast(spark, f"{data_dir}/sf0.01").where("actual is not null").collect():
        year_before = dt.date.fromisoformat(r["week"][:10]) - dt.timedelta(weeks=52)
        own += abs(r["forecast"] - float(r["actual"]))
        naive += abs(sold.get((r["region"], year_before), 0.0) - float(r["actual"]))
    assert 0 < own < 0.9 * naive
