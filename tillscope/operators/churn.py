"""Which active customers will stop buying: a model of their past purchase days.

A customer is active on a date with a purchase in the year before it, and churns
if none follows within a given number of days. The model learns from snapshots
of the same kind on earlier dates, whose outcome was known by the date that it
predicts from. So nothing that happened later can influence a prediction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.kept import keep_table

ACTIVE_DAYS = 365
#: Spans before the snapshot, in days, over which purchases are counted.
SPANS = [30, 90, 180, ACTIVE_DAYS]
FEATURES = [
    "recency", "recency_squared", "tenure", "gap", "overdue", "spend",
    *(f"days_{n}" for n in SPANS), *(f"had_{n}" for n in SPANS[:-1]),
]


def purchase_days(tx: DataFrame) -> DataFrame:
    """customer_id, day, spend: one row per customer and date with a sale, which bounds a hot customer's rows."""
    return tx.groupBy("customer_id", F.to_date("order_date").alias("day")).agg(
        F.coalesce(F.sum("total_price"), F.lit(0)).cast("double").alias("spend")
    )


def churn_snapshots(days: DataFrame, dates: list[dt.date], horizon: int = 90) -> DataFrame:
    """Customers active on each of ``dates``, with ``FEATURES`` of the days before it and what followed.

    Returns ``as_of``, ``customer_id``, ``churned`` (no purchase from that date up
    to ``horizon`` days later, that day excluded) and the features.
    """
    dates_array = F.array(*[F.lit(d) for d in dates])
    ago = F.datediff("as_of", "day")
    before = lambda n: (ago > 0) & (ago <= n)
    seen = days.select("*", F.explode(dates_array).alias("as_of")).groupBy("as_of", "customer_id")
    counts = seen.agg(
        F.min(F.when(ago > 0, ago)).alias("last"),
        F.max(F.when(ago > 0, ago)).alias("first"),
        F.count_if(ago > 0).alias("days"),
        F.sum(F.when(before(ACTIVE_DAYS), F.col("spend"))).alias("spent"),
        *[F.count_if(before(n)).alias(f"n_{n}") for n in SPANS],
        F.count_if((ago <= 0) & (ago > -horizon)).alias("after"),
    ).where(F.col("last") <= ACTIVE_DAYS)
    gap = (F.col("first") - F.col("last") + 30) / F.col("days")  # a newcomer is given a month
    recency = F.log1p("last")
    return counts.select(
        "as_of",
        "customer_id",
        (F.col("after") == 0).alias("churned"),
        recency.alias("recency"),
        (recency * recency).alias("recency_squared"),
        F.log1p("first").alias("tenure"),
        F.log1p(gap).alias("gap"),
        F.log1p(F.col("last") / gap).alias("overdue"),
        F.log1p(F.greatest("spent", F.lit(0.0))).alias("spend"),
        *[F.log1p(f"n_{n}").alias(f"days_{n}") for n in SPANS],
        *[(F.col(f"n_{n}") > 0).cast("double").alias(f"had_{n}") for n in SPANS[:-1]],
    )


def fit_churn(snapshots: DataFrame) -> PipelineModel:
    """A logistic regression of ``churned`` on the features; its optimum does not depend on how rows lie."""
    regression = LogisticRegression(labelCol="label", regParam=1e-3, tol=1e-10, maxIter=200)
    rows = snapshots.withColumn("label", F.col("churned").cast("double"))
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(rows)


def score_churn(snapshots: DataFrame, model: PipelineModel) -> DataFrame:
    """customer_id, churn_probability, churned for customers in ``snapshots``."""
    probability = vector_to_array("probability")[1].alias("churn_probability")
    return model.transform(snapshots).select("customer_id", probability, "churned")


def predict_churn(
    tx: DataFrame, as_of: dt.date, horizon: int = 90, snapshots: int = 4
) -> tuple[DataFrame, PipelineModel | None]:
    """Predictions for the customers active on ``as_of``, and the model, fitted on earlier dates only.

    The model learns from ``snapshots`` dates, ``horizon`` days apart, the last of
    them ``horizon`` days before ``as_of``. Where no customer was active on any of
    them there is no model, and each probability is a half.
    """
    earlier = [as_of - dt.timedelta(days=horizon * n) for n in range(1, snapshots + 1)]
    rows = keep_table(churn_snapshots(purchase_days(tx), [as_of, *earlier], horizon), "churn-snapshots")
    known, asked = rows.where(F.col("as_of") < F.lit(as_of)), rows.where(F.col("as_of") == F.lit(as_of))
    if known.isEmpty():
        return asked.select("customer_id", F.lit(0.5).alias("churn_probability"), "churned"), None
    model = fit_churn(known)
    return score_churn(asked, model), model
