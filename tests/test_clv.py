import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillscope.operators import clv


def test_summary_counts_purchase_days(spark):
    tx = spark.createDataFrame(
        [("A", dt.datetime(2020, 1, 1, 9), 10), ("A", dt.datetime(2020, 1, 1, 15), 5),
         ("A", dt.datetime(2020, 1, 11), 20), ("A", dt.datetime(2020, 1, 11, 8), 10),
         ("A", dt.datetime(2020, 1, 21), 50), ("B", dt.datetime(2020, 1, 31), 7)],
        "customer_id string, order_date timestamp_ntz, total_price int",
    ).withColumn("total_price", F.col("total_price").cast("decimal(10,2)"))
    got = {r[0]: tuple(r[1:]) for r in clv.clv_summary(tx).collect()}
    assert got == {"A": (2, 20, 30, 40.0), "B": (0, 0, 0, 0.0)}


def test_expected_spend_example(spark):
    df = spark.createDataFrame([("A", 2, 40.0), ("B", 0, 0.0)], "customer_id string, frequency bigint, monetary_value double")
    got = {r[0]: r[3] for r in clv.expected_spend(df, clv.GammaGammaParams(6, 4, 15)).collect()}
    assert got == {"A": pytest.approx(38.0), "B": pytest.approx(30.0)}


def test_bgnbd_prediction_matches_the_published_example():
    params = clv.BetaGeoParams(r=0.243, alpha=4.414, a=0.793, b=2.426)
    assert clv.purchases_ahead([39], params, [2], [30.43], [38.86])[0, 0] == pytest.approx(1.22603, abs=1e-5)


@pytest.mark.parametrize("alpha, a, b", [(60.0, 0.8, 2.4), (0.05, 0.3, 0.6), (2.0, 3.5, 0.2)])
def test_predictions_equal_the_plain_series_however_slowly_it_converges(alpha, a, b):
    r, t = 0.24, 180
    got = clv.purchases_ahead([0, t], clv.BetaGeoParams(r, alpha, a, b), [0, 3], [0, 20], [0, 45])
    for (x, tx, T), (none, value) in zip([(0, 0, 0), (3, 20, 45)], got, strict=True):
        z, k = t / (alpha + T + t), np.arange(300_000.0)
        series = 1 + np.cumprod((r + x + k) * (b + x + k) / ((a + b + x - 1 + k) * (k + 1)) * z).sum()
        alive = 1 + (x > 0) * a / (b + x - 1) * ((alpha + T) / (alpha + tx)) ** (r + x)
        plain = (a + b + x - 1) / (a - 1) * (1 - ((alpha + T) / (alpha + T + t)) ** (r + x) * series) / alive
        assert none == pytest.approx(0, abs=1e-12) and value == pytest.approx(plain, rel=1e-8)


def test_lifetime_value_discounts_each_month(spark):
    bg, gg = clv.BetaGeoParams(0.24, 60.0, 0.8, 2.4), clv.GammaGammaParams(6, 4, 15)
    summary = spark.createDataFrame(
        [("A", 2, 20, 30, 40.0)], "customer_id string, frequency bigint, recency int, T int, monetary_value double"
    )
    within = clv.purchases_ahead([30, 60], bg, [2], [20], [30])[0]
    row = clv.customer_lifetime_value(summary, bg, gg, months=2, discount_rate=0.1).first()
    assert row["predicted_purchases_30days"] == pytest.approx(within[0])
    assert row["clv"] == pytest.approx(38.0 * (within[0] / 1.1 + (within[1] - within[0]) / 1.21))


def test_fit_lowers_the_objective_from_its_start(spark):
    rows = [(f"C{i}", i % 5, (i % 5) * 7, 60 + i % 11, 10.0 + (i % 7)) for i in range(300)]
    summary = spark.createDataFrame(rows, "customer_id string, frequency bigint, recency int, T int, monetary_value double")
    fitted = clv.fit_gamma_gamma(summary)
    start = clv.GammaGammaParams(1.0, 1.0, 1.0)
    assert clv.gamma_gamma_objective(summary, fitted) < clv.gamma_gamma_objective(summary, start)
