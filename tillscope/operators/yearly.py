"""Customers from year to year: what drives a change in revenue, and what segments buy later.

Both start from one row for each customer and calendar year (and region), so
that a customer with very many lines is summed up before anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import whole_days_between
from ..functions.quantiles import exact_quantiles
from ..sources.kept import keep_table
from .rfm import QUINTILE_PROBS, segment_of

MEASURES = ["recency", "frequency", "monetary"]
DRIVER_COLUMNS = "scope string, region string, year int, driver string, customers bigint, revenue_before decimal(20,2), revenue_after decimal(20,2)"
SEGMENT_COLUMNS = "segment_year int, segment string, sales_year int, customers bigint, active_customers bigint, revenue decimal(20,2)"


def _money(column: Column) -> Column:
    return F.coalesce(column, F.lit(0)).cast("decimal(20,2)")


def _bin(measure: str) -> Column:
    """1 + the number of the measure's inner edges below its value."""
    return F.size(F.filter(f"{measure}_edges", lambda edge: edge < F.col(measure).cast("double"))) + 1


def _years(sales: DataFrame) -> tuple[int | None, int | None]:
    return tuple(sales.agg(F.year(F.min("order_date")), F.year(F.max("order_date"))).first())


def revenue_change_drivers(sales: DataFrame) -> DataFrame:
    """Customers and their revenue of two successive years by what they did, for the chain and each region.

    ``driver`` is ``new``, ``returned``, ``lost``, ``grown``, ``shrunk`` or
    ``unchanged``. Only sales in a region count for its rows; a null region is one too.
    """
    first, last = _years(sales)
    if first is None:
        return sales.sparkSession.createDataFrame([], DRIVER_COLUMNS)
    year = F.year("order_date").alias("year")
    regional = sales.groupBy("customer_id", "region", year).agg(_money(F.sum("total_price")).alias("revenue"))
    regional = regional.select(F.lit("region").alias("scope"), "region", "customer_id", "year", "revenue")
    chain = regional.groupBy("customer_id", "year").agg(F.sum("revenue").alias("revenue"))
    both = regional.unionByName(chain.withColumns({"scope": F.lit("all"), "region": F.lit(None).cast("string")}))
    own = ["scope", "region", "customer_id"]
    # Each year's revenue is that year's "after" and the next year's "before".
    role = F.explode(F.array(F.struct(F.lit(0).alias("later")), F.struct(F.lit(1).alias("later"))))
    pairs = (
        both.withColumn("first", F.min("year").over(Window.partitionBy(*own)))
        .select("*", role.alias("role"))
        .groupBy(*own, "first", (F.col("year") + F.col("role.later")).alias("year"))
        .agg(
            F.sum(F.when(F.col("role.later") == 1, F.col("revenue"))).alias("before"),
            F.sum(F.when(F.col("role.later") == 0, F.col("revenue"))).alias("after"),
        )
        .where(F.col("year").between(first + 1, last))
    )
    driver = (
        F.when(F.col("first") == F.col("year"), "new")
        .when(F.col("before").isNull(), "returned")
        .when(F.col("after").isNull(), "lost")
        .when(F.col("after") > F.col("before"), "grown")
        .when(F.col("after") < F.col("before"), "shrunk")
        .otherwise("unchanged")
    )
    return pairs.groupBy("scope", "region", "year", driver.alias("driver")).agg(
        F.count("*").alias("customers"),
        _money(F.sum("before")).alias("revenue_before"),
        _money(F.sum("after")).alias("revenue_after"),
    )


def yearly_segments(yearly: DataFrame, first: int, last: int) -> DataFrame:
    """customer_id, segment_year, segment: each customer's segment on every 1 January after year ``first``.

    ``yearly`` has ``customer_id``, ``year``, ``last_sale``, ``frequency`` and
    ``monetary``. All years are scored together, each with its own reference
    date and quintile edges.
    """
    later = F.explode(F.sequence(F.col("year") + 1, F.lit(last))).alias("segment_year")
    known = (
        yearly.where(F.col("year") < last)
        .select("*", later)
        .groupBy("customer_id", "segment_year")
        .agg(F.max("last_sale").alias("last_sale"), F.sum("frequency").alias("frequency"), F.sum("monetary").alias("monetary"))
    )
    newest = known.groupBy("segment_year").agg((F.max("last_sale") + F.make_dt_interval(F.lit(1))).alias("reference"))
    metrics = known.join(newest, "segment_year").withColumn("recency", whole_days_between(F.col("last_sale"), F.col("reference")))
    values = F.explode(F.array(*[F.struct(F.concat_ws(" ", "segment_year", F.lit(m)).alias("m"), F.col(m).cast("double").alias("v")) for m in MEASURES]))
    _, edges = exact_quantiles(metrics.select(values.alias("p")).select("p.m", "p.v"), "m", "v", QUINTILE_PROBS)
    inner = [(year, *[edges[f"{year} {m}"][1:5] for m in MEASURES]) for year in range(first + 1, last + 1)]
    table = metrics.sparkSession.createDataFrame(inner, "segment_year int, " + ", ".join(f"{m}_edges array<double>" for m in MEASURES))
    r, f, m = map(_bin, MEASURES)
    return metrics.join(F.broadcast(table), "segment_year").select("customer_id", "segment_year", segment_of(6 - r, f, m).alias("segment"))


def segment_long_term_revenue(sales: DataFrame) -> DataFrame:
    """What the segments of each 1 January bought in that year and every later one."""
    first, last = _years(sales)
    if first is None or first == last:
        return sales.sparkSession.createDataFrame([], SEGMENT_COLUMNS)
    yearly = keep_table(
        sales.groupBy("customer_id", F.year("order_date").alias("year")).agg(
            F.max("order_date").alias("last_sale"),
            F.count("order_id").alias("frequency"),
            _money(F.sum("total_price")).alias("monetary"),
        ),
        "customer-years",
    )
    segments = keep_table(yearly_segments(yearly, first, last), "yearly-segments")
    group = ["segment_year", "segment", "sales_year"]
    sizes = segments.groupBy("segment_year", "segment").agg(F.count("*").alias("customers"))
    rows = sizes.select("*", F.explode(F.sequence("segment_year", F.lit(last))).alias("sales_year"))
    bought = (
        segments.join(yearly.select("customer_id", F.col("year").alias("sales_year"), "monetary"), "customer_id")
        .where(F.col("sales_year") >= F.col("segment_year"))
        .groupBy(*group)
        .agg(F.count("*").alias("active_customers"), F.sum("monetary").alias("revenue"))
    )
    active = F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers")
    return rows.join(bought, group, "left").select(*group, "customers", active, _money(F.col("revenue")).alias("revenue"))
