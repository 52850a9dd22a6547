"""Customer profiles, the column audit and model fits on rows made up for these tests."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from tillscope.functions import special
from tillscope.operators import clv, profile, quality
from tillscope.operators.likelihood import average_spend, objective, repeat_purchases
from tillscope.plans import reports

SUMMARY = "customer_id string, frequency bigint, recency int, T int, monetary_value double"


def test_profile_of_each_customer(spark):
    day = lambda n: dt.datetime(2020, 1, n, 8)
    sales = [
        ("A", "O1", "S2", day(3), Decimal(5), "tea"), ("A", "O1", "S2", day(3), None, "tea "), ("A", "O2", "S10", day(1), Decimal(-2), None),
        ("A", "O3", "S10", day(9), Decimal(1), "tea "), ("A", "O4", "S2", day(4), Decimal(1), "tea"), ("B", "O5", "S1", day(2), None, None),
    ]
    sales = spark.createDataFrame(
        sales, "customer_id string, order_id string, store_id string, order_date timestamp_ntz, total_price decimal(10,2), category string"
    )
    customers = spark.createDataFrame([(1, "A", " Ann ", None), (2, "B", None, "b"), (3, "C", "Cy", "c")], "customer_key long, customer_id string, customer_name string, contact string")
    rfm = spark.createDataFrame([("A", "N", "Loyal"), ("B", None, "Potential")], "customer_id string, region string, segment string")
    value = spark.createDataFrame([("A", 9.5), ("B", 1.0)], "customer_id string, clv double")
    found = {r[0]: tuple(r)[1:] for r in profile.customer_profile(customers, sales, rfm, value).collect()}
    assert found == {
        "A": (" Ann ", None, "N", "Loyal", 9.5, day(1), day(9), 4, Decimal(5), "tea", "S10"),  # both favourites are ties
        "B": (None, "b", None, "Potential", 1.0, day(2), day(2), 1, Decimal(0), None, "S1"),
        "C": ("Cy", "c", None, None, None, None, None, 0, Decimal(0), None, None),
    }


def test_column_profile_counts_every_row(spark):
    rows = [("ä" * 20, None, Decimal(1)), ("ä" * 21, "", None), ("a", "x" * 5000, Decimal(1)), ("a", "x ", Decimal("1.50")), ("a", "x", None)]
    df = spark.createDataFrame(rows, "item_id string, description string, price decimal(10,2)")
    found = {r[1]: tuple(r)[2:] for r in quality.column_profile(df, "made_up").collect()}
    assert found == {"item_id": (5, 0, 3, 1), "description": (5, 1, 4, 0), "price": (5, 2, 2, 0)}


def test_audit_and_profile_are_written_for_other_sessions(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    audit = {(r["table_name"], r["column_name"]): r for r in reports.warehouse_audit(spark, folder).collect()}
    assert len(audit) == 38
    other = spark.newSession()
    assert other.table("warehouse_audit").count() == 38
    unmatched = {r["foreign_key"]: r["n"] for r in other.table("foreign_key_violations").collect()}
    conflicts = Counter(r["table_name"] for r in other.table("unique_key_violations").where("n_distinct > 1").collect())
    for (table, column), row in audit.items():
        first_of_master = column == f"{table.removeprefix('raw_')}_id"
        assert row["conflicting_ids"] == (conflicts[table] if first_of_master else None)
        assert row["unmatched_rows"] == (unmatched.get(column) if table == "raw_sales" else None)
    reports.customer_profile(spark, folder)
    assert other.table("customer_profile_view").count() == reports.dim_customer(spark, folder).count()


def test_log_gamma_and_its_derivatives():
    from math import lgamma

    z = np.array([0.01, 0.5, 1, 7.9, 8, 300])
    step = lambda f: (f(z * 1.00001) - f(z * 0.99999)) / (2e-5 * z)
    assert special.log_gamma(z) == pytest.approx([lgamma(v) for v in z], abs=1e-10)
    assert special.digamma(z) == pytest.approx(step(special.log_gamma), rel=1e-6)
    assert special.trigamma(z) == pytest.approx(step(special.digamma), rel=1e-6)


@pytest.fixture(scope="module")
def customers():
    """Customers who buy at their own pace and leave by chance, as both models assume."""
    rng, rows = np.random.default_rng(1), []
    for n in range(1500):
        pace, leave, end, last, x = rng.gamma(0.8) / 60, rng.beta(0.9, 3), int(rng.integers(100, 700)), 0, 0
        while (now := last + rng.exponential(1 / pace)) < end:
            last, x = now, x + 1
            if rng.random() < leave:
                break
        spend = rng.gamma(6 * x, rng.gamma(4) ** -1 * 15 / x) if x else 0.0
        rows.append((f"C{n}", x, int(last), end, float(spend)))
    return rows


def test_fits_end_where_the_objective_is_flat_and_lowest(spark, customers):
    summary = spark.createDataFrame(customers, SUMMARY)
    bg, gg = clv.fit_bgnbd(summary), clv.fit_gamma_gamma(summary)
    best = clv.bgnbd_objective(summary, bg), clv.gamma_gamma_objective(summary, gg)
    for field, factor in [("r", 1.02), ("alpha", 0.98), ("a", 1.02), ("b", 0.98)]:
        moved = clv.BetaGeoParams(**{**bg.__dict__, field: getattr(bg, field) * factor})
        assert clv.bgnbd_objective(summary, moved) > best[0]
    for field in "pqv":
        moved = clv.GammaGammaParams(**{**gg.__dict__, field: getattr(gg, field) * 1.02})
        assert clv.gamma_gamma_objective(summary, moved) > best[1]
    rows, scale = clv._scaled(summary)
    assert np.abs(objective(rows, repeat_purchases, np.array([bg.r, bg.alpha / scale, bg.a, bg.b]), 0.01)[1]).max() < 1e-6
    assert np.abs(objective(clv.repeat_spend(summary), average_spend, np.array([gg.p, gg.q, gg.v]), 0.01)[1]).max() < 1e-6


def test_holdout_uses_only_the_past(spark):
    rng, split = random.Random(3), dt.date(2020, 9, 1)
    rows = [
        (f"C{n}", dt.datetime(2020, 1, 1) + dt.timedelta(days=rng.randrange(420), hours=k), Decimal(3))
        for n in range(150) for k in range(rng.randrange(1, 14))
    ]
    sales = spark.createDataFrame(rows, "customer_id string, order_date timestamp_ntz, total_price decimal(10,2)")
    bands, fitted = clv.holdout_validation(sales, split, days=60, bands=4)
    days = {(c, day.date()) for c, day, _ in rows}
    before = Counter(c for c, day in days if day < split)
    after = Counter(c for c, day in days if split <= day < split + dt.timedelta(days=60))
    found = {r["frequency_band"]: r for r in bands.collect()}
    assert found.keys() == {min(n - 1, 4) for n in before.values()}
    for band, row in found.items():
        own = [c for c, n in before.items() if min(n - 1, 4) == band]
        assert (row["customers"], row["actual_mean"]) == (len(own), pytest.approx(sum(after[c] for c in own) / len(own)))
    past, same = clv.holdout_validation(sales.where("order_date < '2020-09-01'"), split, days=60, bands=4)
    assert same == fitted
    assert {r["frequency_band"]: r["predicted_mean"] for r in past.collect()} == pytest.approx({b: r["predicted_mean"] for b, r in found.items()})
