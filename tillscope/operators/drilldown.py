"""Totals of sales at every level of place, calendar and item category.

Revenue adds up from the finest cells. So do distinct counts once every order (and
every customer) counts in one cell of each group only: its sales are brought
together and marked where they are its first in a group. Only the sums of cells,
whose number does not grow with the sales, are then lifted to all levels.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACES = ["region", "district", "upazila"]
PERIODS = ["year", "quarter", "month"]
CELL = [*PLACES, "month", "category"]
GROUP = ["place_level", *PLACES, "period_level", "period_start", "category_level", "category"]


# All combinations of levels; the place of one in this list is its bit in a mark.
LEVELS = list(product(["all", *PLACES], ["all", *PERIODS], ["all", "category"]))


def _at_all_levels(cells: DataFrame) -> DataFrame:
    """Each row of ``cells`` once for every combination of levels, with the columns of ``GROUP``.

    Arrays in ``orders`` and ``customers`` hold a count for each combination.
    """
    level = F.posexplode(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip("ptc", own, strict=True)]) for own in LEVELS]))
    place, period, category = (F.col("level").getField(n) for n in "ptc")
    start = F.lit(None).cast("date")
    for name in PERIODS:
        start = F.when(period == name, F.trunc("month", name)).otherwise(start)
    return cells.select("*", level.alias("bit", "level")).select(
        place.alias("place_level"),
        *[F.when(place.isin(PLACES[n:]), F.col(name)).alias(name) for n, name in enumerate(PLACES)],
        period.alias("period_level"),
        start.alias("period_start"),
        category.alias("category_level"),
        F.when(category == "category", F.col("category")).alias("category"),
        "revenue",
        *[F.col(name)[F.col("bit")].alias(name) for name in ("orders", "customers")],
    )


def _marked(sales: DataFrame, own: str) -> DataFrame:
    """Add ``first``: a bit for each combination of levels in whose group no earlier row has the same ``own``.

    Rows of one ``own`` are sorted by month within a place and category, so one
    sorting serves all periods.
    """
    first = F.lit(0).cast("bigint")
    for places, categories in product(range(len(PLACES) + 1), range(2)):
        group = Window.partitionBy(own, *PLACES[:places], *["category"][:categories]).orderBy("month")
        starts, before = F.row_number().over(group) == 1, F.lag("month").over(group)
        for periods, name in enumerate(["all", *PERIODS]):
            new = starts if name == "all" else starts | ~F.trunc(before, name).eqNullSafe(F.trunc("month", name))
            bit = (places * (len(PERIODS) + 1) + periods) * 2 + categories
            first = first + F.when(new, F.lit(1 << bit)).otherwise(0)
    return sales.withColumn("first", first)


def _distinct_counts(sales: DataFrame, own: str, name: str) -> DataFrame:
    """For each cell, an array ``name`` of how many ``own`` count there at each combination of levels."""
    marks = _marked(sales.where(F.col(own).isNotNull()), own).groupBy(*CELL, "first").agg(F.count("*").alias("n"))
    counts = [F.sum(F.when(F.col("first").bitwiseAND(F.lit(1 << bit)) != 0, F.col("n")).otherwise(0)) for bit in range(len(LEVELS))]
    return marks.groupBy(*CELL).agg(F.array(*counts).alias(name))


def sales_drilldown(sales: DataFrame) -> DataFrame:
    """Revenue, distinct orders and distinct customers of every group at all 32 combinations of levels.

    ``sales`` has ``order_id``, ``customer_id``, ``order_date``, ``total_price``,
    the store's ``region``, ``district`` and ``upazila``, and ``category``. A null
    there is a group of its own, told from a total by the level columns. A place
    is a store field with those above it; ``period_start`` is the first day of
    the year, quarter or month.
    """
    sales = sales.select("order_id", "customer_id", *PLACES, "category", "total_price", F.trunc("order_date", "month").alias("month"))
    none = F.array_repeat(F.lit(0).cast("bigint"), len(LEVELS))
    cells = [
        sales.groupBy(*CELL).agg(F.sum("total_price").alias("revenue")),
        _distinct_counts(sales.select("order_id", *CELL), "order_id", "orders"),
        # A customer with very many sales has at most one row for each cell when they come together.
        _distinct_counts(sales.select("customer_id", *CELL).distinct(), "customer_id", "customers"),
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), cells)
    every = every.withColumns({name: F.coalesce(name, none) for name in ("orders", "customers")})
    return _at_all_levels(every).groupBy(*GROUP).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("customers").alias("customers"),
    )
