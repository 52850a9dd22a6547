"""Building the star schema: five dimensions and the sales fact.

Dimensions: rows equal in every column count once; an id that still has two
or more different rows is a key violation and is left out (the audits in
``quality`` report it). Keys are dense ranks of the id in binary order.

Sales: a row that comes again in a later load with only ``loaded_at``
changed is a redelivery; only the copies of the earliest load are kept, and
repeats inside that load all stay. A kept row is valid when all five ids
name a dimension row. Invalid rows are not an error: they go to the
quarantine with the first reason they failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_day_first
from ..functions.keys import dense_keys
from ..sources.raw import SALE_CONTENT

# Order in which sale ids are checked, with the dimension each one must name.
SALE_CHECKS = [
    ("payment_id", "payment_key"),
    ("customer_id", "customer_key"),
    ("time_id", "time_key"),
    ("item_id", "item_key"),
    ("store_id", "store_key"),
]

FACT_COLUMNS = [
    "order_id",
    "payment_key",
    "customer_key",
    "time_key",
    "item_key",
    "store_key",
    "quantity",
    "unit",
    "unit_price",
    "total_price",
]


def _dimension_sql(table: str, id_col: str, key_col: str, cols: str) -> str:
    return f"""
WITH rows AS (SELECT DISTINCT {cols} FROM {table} WHERE {id_col} IS NOT NULL),
ok AS (SELECT * FROM rows WHERE {id_col} IN (SELECT {id_col} FROM rows GROUP BY {id_col} HAVING count(*) = 1))
SELECT CAST(row_number() OVER (ORDER BY {id_col}) AS BIGINT) AS {key_col}, * FROM ok
"""


# Reference SQL (DuckDB, over views named as the raw tables) of three dimensions.
DIM_STORE_SQL = _dimension_sql("raw_store", "store_id", "store_key", "store_id, region, district, upazila")
DIM_PAYMENTS_SQL = _dimension_sql("raw_payment", "payment_id", "payment_key", "payment_id, payment_type, bank_name")
DIM_ITEM_SQL = _dimension_sql(
    "raw_item", "item_id", "item_key",
    "item_id, item_name, category, description, price, manufacture_country, supplier, unit",
)


def consistent_rows(df: DataFrame, id_col: str) -> DataFrame:
    """One row per id whose rows all agree; ids with conflicting rows are dropped.

    All rows of an id meet in one shuffle. There equal rows become one (nulls
    equal), and an id that still has several is in conflict.
    """
    rows = df.where(F.col(id_col).isNotNull()).repartition(F.col(id_col)).distinct()
    different = F.count(F.lit(1)).over(Window.partitionBy(id_col))
    rest = [c for c in df.columns if c != id_col]
    return rows.withColumn("__n", different).where("__n = 1").select(id_col, *rest)


def dim_customer(raw_customer: DataFrame) -> DataFrame:
    """customer_key, customer_id, customer_name, contact; names kept exactly as typed."""
    rows = consistent_rows(
        raw_customer.select("customer_id", F.col("c_name").alias("customer_name"), "contact"),
        "customer_id",
    )
    return dense_keys(rows, "customer_id", "customer_key")


def parsed_time(raw_time: DataFrame) -> DataFrame:
    """raw_time with ``date_time`` parsed; rows whose text does not parse are left out."""
    cols = [c for c in raw_time.columns if c not in ("time_id", "date_time")]
    return raw_time.select(
        "time_id", parse_day_first(F.col("date_time")).alias("date_time"), *cols
    ).where(F.col("date_time").isNotNull())


def dim_time(raw_time: DataFrame) -> DataFrame:
    """time_key, time_id, parsed date_time and the seven calendar fields as delivered."""
    return dense_keys(consistent_rows(parsed_time(raw_time), "time_id"), "time_id", "time_key")


def dim_item(raw_item: DataFrame) -> DataFrame:
    """item_key plus the eight item columns copied exactly."""
    return dense_keys(consistent_rows(raw_item, "item_id"), "item_id", "item_key")


def dim_store(raw_store: DataFrame) -> DataFrame:
    """store_key, store_id, region, district, upazila; regions kept exactly."""
    return dense_keys(consistent_rows(raw_store, "store_id"), "store_id", "store_key")


def dim_payments(raw_payment: DataFrame) -> DataFrame:
    """payment_key, payment_id, payment_type, bank_name (the text ``None`` stays text)."""
    return dense_keys(consistent_rows(raw_payment, "payment_id"), "payment_id", "payment_key")


def mark_redeliveries(raw_sales: DataFrame) -> DataFrame:
    """Add ``redelivered``: the row repeats, in a later load, a row of an earlier load.

    The window groups identical sale contents (nulls equal).
    """
    content = Window.partitionBy(*[F.col(c) for c in SALE_CONTENT])
    first_load = F.min("loaded_at").over(content)
    return raw_sales.withColumn("redelivered", F.col("loaded_at") > first_load)


def judge_sales(raw_sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every raw sale row with its five keys, dimension attributes and ``reason``.

    ``reason`` is null for a valid row, ``redelivered`` for a dropped
    redelivery, otherwise ``null_<col>`` or ``unknown_<col>`` for the first
    failing id in the order payment, customer, time, item, store.

    Sales are shuffled twice, while their rows are still narrow: by customer,
    then by time. Copies of a sale share its time, so redeliveries are found in
    the same shuffle that the times are joined in.
    """
    return _judged(_with_times(mark_redeliveries(_with_customers(raw_sales, dims).repartition("time_id")), dims), dims)


def judge_marked(marked: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """``judge_sales`` for rows that already carry the ``redelivered`` flag."""
    return _judged(_with_times(_with_customers(marked, dims), dims), dims)


def _with_customers(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Add customer_key. Only customers are hashed, so the many sales of one need no sorting."""
    customers = dims["dim_customer"].select("customer_id", "customer_key")
    return sales.join(customers.hint("shuffle_hash"), "customer_id", "left")


def _with_times(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Add time_key and the parsed and delivered fields of the sale time."""
    times = dims["dim_time"].select(
        "time_id",
        "time_key",
        F.col("date_time").alias("order_date"),
        F.col("year").alias("t_year"),
        F.col("month").alias("t_month"),
    )
    return sales.join(times.hint("shuffle_hash"), "time_id", "left")


def _judged(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Join the small dimensions, which are broadcast if their size allows, and add ``reason``."""
    pay = dims["dim_payments"].select("payment_id", "payment_key", "payment_type")
    item = dims["dim_item"].select("item_id", "item_key", "item_name", "category")
    store = dims["dim_store"].select("store_id", "store_key", "region")
    joined = sales.join(pay, "payment_id", "left").join(item, "item_id", "left").join(store, "store_id", "left")
    reason: Column = F.when(F.col("redelivered"), F.lit("redelivered"))
    for id_col, key_col in SALE_CHECKS:
        reason = reason.when(F.col(id_col).isNull(), F.lit(f"null_{id_col}")).when(
            F.col(key_col).isNull(), F.lit(f"unknown_{id_col}")
        )
    return joined.withColumn("reason", reason)


def fact_sales(judged: DataFrame) -> DataFrame:
    """Valid rows with the five surrogate keys; values copied as stored."""
    return judged.where(F.col("reason").isNull()).select(*FACT_COLUMNS)


def fact_sales_of_valid(valid: DataFrame) -> DataFrame:
    """The fact columns of wide valid rows."""
    return valid.select(*FACT_COLUMNS)


def valid_sales(judged: DataFrame) -> DataFrame:
    """Valid rows in a wide form: natural ids, keys, parsed time and attributes."""
    return judged.where(F.col("reason").isNull()).drop("reason", "redelivered")


def sales_quarantine(judged: DataFrame) -> DataFrame:
    """Every raw row left out of the fact, with all raw columns and the first reason."""
    from ..sources.raw import RAW_SALES

    return judged.where(F.col("reason").isNotNull()).select(
        *[f.name for f in RAW_SALES.fields], "reason"
    )
