"""Customer lifetime value: BG/NBD repeat purchases and Gamma-Gamma spend.

The summary counts purchase *days*: frequency is the number of distinct
purchase days minus one, recency the days from first to last purchase day,
T the days from the first purchase day to the end of observation, and
monetary_value the mean day total excluding the first day (0 when there is
no repeat day). These differ from RFM's frequency and recency.

Both models are fitted by Newton steps (see ``likelihood``), each one Spark job
over the customers, of which only sums reach the driver.

Predictions use the Gauss hypergeometric series in Euler's form,
H = (1-z)^(a-1) 2F1(a+b-1-r, a-1; a+b+x-1; z), which converges quickly
and cannot overflow for customers with many purchase days.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.kept import keep_table
from .likelihood import average_spend, fit, objective, repeat_purchases


@dataclass(frozen=True)
class BetaGeoParams:
    r: float
    alpha: float
    a: float
    b: float


@dataclass(frozen=True)
class GammaGammaParams:
    p: float
    q: float
    v: float


def clv_summary(tx: DataFrame, observation_end=None) -> DataFrame:
    """customer_id, frequency, recency, T, monetary_value from sale lines.

    Lines are first summed per customer and day (partial aggregation), so a
    customer with many lines is reduced before the per-customer step.
    """
    daily = tx.groupBy("customer_id", F.to_date("order_date").alias("day")).agg(
        F.coalesce(F.sum("total_price"), F.lit(0).cast("decimal(20,2)")).alias("total")
    )
    if observation_end is None:
        observation_end = daily.agg(F.max("day")).first()[0]
    end = F.lit(observation_end).cast("date")
    per = daily.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("total").alias("all_total"),
        F.min_by("total", "day").alias("first_total"),
    )
    freq = (F.col("days") - 1).cast("bigint")
    return per.select(
        "customer_id",
        freq.alias("frequency"),
        F.datediff("last_day", "first_day").cast("int").alias("recency"),
        F.datediff(end, "first_day").cast("int").alias("T"),
        F.when(
            freq > 0, (F.col("all_total") - F.col("first_total")).cast("double") / freq.cast("double")
        )
        .otherwise(F.lit(0.0))
        .alias("monetary_value"),
    )


def purchases_ahead(days: list[float], params: BetaGeoParams, x, tx, T) -> np.ndarray:
    """Expected purchases within each of ``days`` (columns) for arrays of customers (rows).

    The series of every value runs until a bound on all its further terms
    falls below the precision of its sum. ``params.a`` must not be 1.
    """
    r, alpha, a, b = params.r, params.alpha, params.a, params.b
    x, tx, T = (np.asarray(v, float)[:, None] for v in (x, tx, T))
    z = np.asarray(days, float) / (alpha + T + np.asarray(days, float))
    c = a + b - 1 + x
    total = np.ones(z.shape)
    live = np.arange(z.size)
    own_z, own_c = z.ravel(), np.broadcast_to(c, z.shape).ravel()
    term, own, k = np.ones(z.size), np.ones(z.size), 0
    first, second = a + b - 1 - r, a - 1
    while live.size:
        for k in range(k, k + 16):
            term = term * own_z * ((k + first) * (k + second) / (k + 1)) / (own_c + k)
            own = own + term
        k += 1
        # From here on, a term is at most ``ratio`` times the one before it.
        ratio = own_z * max(1.0, (k + second) / (k + 1))
        more = (ratio >= 1) | (np.abs(term) * ratio > 1e-17 * np.abs(own) * (1 - ratio))
        more |= k <= max(-first, -second)
        total.flat[live[~more]] = own[~more]
        live, own_z, own_c, term, own = (v[more] for v in (live, own_z, own_c, term, own))
    with np.errstate(all="ignore"):
        odds = np.exp(np.log(a / (b - 1 + x)) + (r + x) * np.log((alpha + T) / (alpha + tx)))
    return c / (a - 1) * (1 - (1 - z) ** (a - 1) * total) / (1 + np.where(x > 0, odds, 0))


def _purchases_col(days: list[float], params: BetaGeoParams) -> Column:
    """:func:`purchases_ahead` as an array column over frequency, recency and T."""

    @F.pandas_udf("array<double>")
    def run(x: pd.Series, tx: pd.Series, T: pd.Series) -> pd.Series:
        return pd.Series(list(purchases_ahead(days, params, x, tx, T)))

    return run("frequency", "recency", "T")


def predicted_purchases(summary: DataFrame, params: BetaGeoParams, t: float = 30) -> DataFrame:
    """The summary plus predicted_purchases_30days (expected purchases in ``t`` days)."""
    return summary.withColumn("predicted_purchases_30days", _purchases_col([t], params)[0])


def expected_spend_col(params: GammaGammaParams, x: Column, m: Column) -> Column:
    """p (v + x m) / (p x + q - 1); null wherever the denominator is not positive."""
    p, q, v = params.p, params.q, params.v
    den = F.lit(p) * x.cast("double") + F.lit(q - 1.0)
    return F.when(den > 0, F.lit(p) * (F.lit(v) + x.cast("double") * m) / den)


def expected_spend(summary: DataFrame, params: GammaGammaParams) -> DataFrame:
    """customer_id, frequency, monetary_value, expected_spend."""
    return summary.select(
        "customer_id",
        "frequency",
        "monetary_value",
        expected_spend_col(params, F.col("frequency"), F.col("monetary_value")).alias("expected_spend"),
    )


def with_lifetime_value(
    summary: DataFrame,
    bg: BetaGeoParams,
    gg: GammaGammaParams,
    months: int = 6,
    discount_rate: float = 0.01,
    month_days: int = 30,
) -> DataFrame:
    """The summary plus predicted_purchases_30days and clv.

    With E(t) purchases expected in t days, clv is the sum over months i of
    spend * (E(30i) - E(30(i-1))) / (1 + rate)^i.
    """
    days = [30, *(month_days * i for i in range(1, months + 1))]
    ahead = summary.withColumn("_ahead", _purchases_col(days, bg))
    spend = expected_spend_col(gg, F.col("frequency"), F.col("monetary_value"))
    total, before = F.lit(0.0), F.lit(0.0)
    for i in range(1, months + 1):
        within = F.col("_ahead")[i]
        total, before = total + (within - before) / F.lit((1.0 + discount_rate) ** i), within
    return ahead.select(
        *summary.columns, F.col("_ahead")[0].alias("predicted_purchases_30days"), (spend * total).alias("clv")
    )


def customer_lifetime_value(
    summary: DataFrame,
    bg: BetaGeoParams,
    gg: GammaGammaParams,
    months: int = 6,
    discount_rate: float = 0.01,
) -> DataFrame:
    """customer_id, predicted_purchases_30days, clv."""
    return with_lifetime_value(summary, bg, gg, months, discount_rate).select(
        "customer_id", "predicted_purchases_30days", "clv"
    )


# ----------------------------------------------------------------------------- fitting


def bgnbd_histogram(summary: DataFrame) -> DataFrame:
    """Customers with equal (frequency, recency, T) share one weighted row."""
    return summary.groupBy(F.col("frequency").alias("x"), F.col("recency").alias("tx"), "T").agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )


def fit_bgnbd(summary: DataFrame, penalizer: float = 0.01) -> BetaGeoParams:
    """Fit r, alpha, a, b by minimising -mean(ln L) + penalizer * (r^2 + A^2 + a^2 + b^2).

    Times are divided by s = max T before fitting (A = alpha / s) and alpha is
    scaled back afterwards.
    """
    rows, scale = _scaled(summary)
    r, alpha, a, b = fit(rows, repeat_purchases, 4, penalizer).tolist()
    return BetaGeoParams(r, alpha * scale, a, b)


def _scaled(summary: DataFrame) -> tuple[DataFrame, float]:
    """The rows of the BG/NBD fit with times divided by the longest, and the longest."""
    rows = keep_table(bgnbd_histogram(summary), "purchase-histogram")
    scale = float(rows.agg(F.max("T")).first()[0] or 1)
    return rows.withColumn("tx", F.col("tx") / scale).withColumn("T", F.col("T") / scale), scale


def repeat_spend(summary: DataFrame) -> DataFrame:
    """Customers with frequency > 0 and monetary_value > 0, equal (x, m) weighted together."""
    return (
        summary.where((F.col("frequency") > 0) & (F.col("monetary_value") > 0))
        .groupBy(F.col("frequency").alias("x"), F.col("monetary_value").alias("m"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def fit_gamma_gamma(summary: DataFrame, penalizer: float = 0.01) -> GammaGammaParams:
    """Fit p, q, v over customers with frequency > 0 and monetary_value > 0."""
    rows = keep_table(repeat_spend(summary), "spend-histogram")
    return GammaGammaParams(*fit(rows, average_spend, 3, penalizer).tolist())


def bgnbd_objective(summary: DataFrame, params: BetaGeoParams, penalizer: float = 0.01) -> float:
    """The BG/NBD fit objective at ``params`` (for checking a fit)."""
    rows, scale = _scaled(summary)
    theta = np.array([params.r, params.alpha / scale, params.a, params.b])
    return objective(rows, repeat_purchases, theta, penalizer)[0]


def gamma_gamma_objective(summary: DataFrame, params: GammaGammaParams, penalizer: float = 0.01) -> float:
    """The Gamma-Gamma fit objective at ``params``."""
    return objective(repeat_spend(summary), average_spend, np.array([params.p, params.q, params.v]), penalizer)[0]


def params_frame(spark, params) -> DataFrame:
    """A one-row table of fitted parameters."""
    names = list(params.__dataclass_fields__)
    return spark.createDataFrame([tuple(float(getattr(params, n)) for n in names)], ", ".join(f"{n} double" for n in names))


def clv_output(summary: DataFrame, penalizer: float = 0.01) -> DataFrame:
    """The published table: summary, 30-day prediction and six-month CLV from fresh fits."""
    bg = fit_bgnbd(summary, penalizer)
    gg = fit_gamma_gamma(summary, penalizer)
    columns = ["customer_id", "frequency", "recency", "T", "monetary_value"]
    return with_lifetime_value(summary.select(*columns), bg, gg)


def holdout_validation(
    tx: DataFrame, split: date, days: int = 180, bands: int = 7, penalizer: float = 0.01
) -> tuple[DataFrame, BetaGeoParams]:
    """Predicted and actual purchases in the ``days`` from ``split`` on, by a model of the sales before it.

    Returns ``frequency_band`` (the repeat purchases before, from ``bands`` on
    together), ``customers``, ``predicted_mean`` and ``actual_mean`` (days with a
    purchase), and the fitted parameters. Only customers with a sale before count.
    """
    day = F.to_date("order_date")
    summary = keep_table(clv_summary(tx.where(day < F.lit(split)), split - timedelta(days=1)), "past-purchases")
    params = fit_bgnbd(summary, penalizer)
    within = tx.where((day >= F.lit(split)) & (day < F.lit(split + timedelta(days=days))))
    actual = within.select("customer_id", day.alias("day")).distinct().groupBy("customer_id").agg(F.count("*").alias("actual"))
    both = summary.withColumn("predicted", _purchases_col([days], params)[0]).join(actual, "customer_id", "left")
    by_band = both.groupBy(F.least("frequency", F.lit(bands)).cast("int").alias("frequency_band")).agg(
        F.count("*").alias("customers"),
        F.avg("predicted").alias("predicted_mean"),
        F.avg(F.coalesce("actual", F.lit(0))).alias("actual_mean"),
    )
    return by_band, params


def clv_by_segment(clv: DataFrame, rfm: DataFrame) -> DataFrame:
    """segment, customers, clv_sum, clv_mean, predicted_mean."""
    return (
        clv.join(rfm.select("customer_id", "segment"), "customer_id")
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("clv").alias("clv_sum"),
            F.avg("clv").alias("clv_mean"),
            F.avg("predicted_purchases_30days").alias("predicted_mean"),
        )
    )
