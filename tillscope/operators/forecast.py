"""Forecast of each region's weekly revenue.

A region goes on at the level of its last half year, moved as the whole chain's
revenue moved at the same time of the two years before. Single weeks of a region
vary too much to be repeated a year later; the chain's show season and growth.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import week_label, week_start
from ..sources.kept import keep_table

QUARTER, YEAR, RECENT, AROUND = 13, 52, 26, 2
COLUMNS = "region string, week string, forecast double, actual decimal(20,2)"


def chain_moves(weekly: DataFrame, start: _dt.date, weeks: int = QUARTER, years: int = 2) -> list[float]:
    """For each of ``weeks`` from ``start``, the chain's revenue then in earlier years over that of the half year before.

    Only years whose weeks are all known count; without one, every move is 1.
    """
    offset = F.floor(F.date_diff("monday", F.lit(start)) / 7).cast("int").alias("offset")
    rows = weekly.where(F.col("monday") < F.lit(start)).groupBy(offset).agg(F.sum("revenue").cast("double").alias("revenue"))
    chain = {r["offset"]: r["revenue"] for r in rows.collect()}  # one number a week
    known = [YEAR * k for k in range(1, years + 1) if min(chain, default=0) <= -YEAR * k - RECENT]
    before = sum(chain.get(n - back, 0.0) for back in known for n in range(-RECENT, 0)) / RECENT
    moves = []
    for week in range(weeks):
        then = sum(chain.get(week + d - back, 0.0) for back in known for d in range(-AROUND, AROUND + 1)) / (2 * AROUND + 1)
        moves.append(then / before if before > 0 and then > 0 else 1.0)
    return moves


def forecast_regions(weekly: DataFrame, start: _dt.date, since: _dt.date) -> DataFrame:
    """region, monday, forecast for a quarter from ``start``, from earlier weeks only.

    ``weekly`` has ``region``, ``monday`` and ``revenue``. Regions without a sale before ``since`` are left out.
    """
    recent = F.date_diff(F.lit(start), "monday") <= 7 * RECENT
    age = F.least(F.lit(RECENT), F.date_diff(F.lit(start), F.min("monday")) / 7)
    levels = (
        weekly.where(F.col("monday") < F.lit(start))
        .groupBy("region")
        .agg((F.coalesce(F.sum(F.when(recent, F.col("revenue"))), F.lit(0)).cast("double") / age).alias("level"), F.min("monday").alias("first"))
        .where(F.col("first") < F.lit(since))
    )
    moves = F.posexplode(F.array(*map(F.lit, chain_moves(weekly, start)))).alias("n", "move")
    return levels.select("*", moves).select(
        "region", F.date_add(F.lit(start), F.col("n") * 7).alias("monday"), (F.col("level") * F.col("move")).alias("forecast")
    )


def revenue_forecast(sales: DataFrame) -> DataFrame:
    """Forecast and actual revenue of the latest 13 weeks, and a forecast of the next 13, for each region.

    The latest weeks are forecast from the sales before them alone, which shows
    how far the forecast can be trusted.
    """
    weekly = keep_table(
        sales.groupBy("region", week_start(F.col("order_date")).alias("monday")).agg(
            F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(20,2)").alias("revenue")
        ),
        "weekly-revenue",
    )
    last = weekly.agg(F.max("monday")).first()[0]
    if last is None:
        return sales.sparkSession.createDataFrame([], COLUMNS)
    future = last + _dt.timedelta(weeks=1)
    tested = future - _dt.timedelta(weeks=QUARTER)
    actual = weekly.select(F.col("region").alias("r"), F.col("monday").alias("m"), "revenue")
    same = F.col("region").eqNullSafe(F.col("r")) & (F.col("monday") == F.col("m"))
    every = forecast_regions(weekly, tested, tested).unionByName(forecast_regions(weekly, future, tested))
    known = F.when(F.col("monday") < F.lit(future), F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)"))
    return every.join(actual, same, "left").select("region", week_label(F.col("monday")).alias("week"), "forecast", known.alias("actual"))
