"""The raw staging tables: declared schemas and readers.

Every raw table is read with the declared column types, so a loader that
delivers a wider type cannot leak it into the warehouse. Ids are opaque text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

RAW_SALES = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("payment_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("time_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit", T.StringType()),
        T.StructField("unit_price", MONEY),
        T.StructField("total_price", MONEY),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

RAW_CUSTOMER = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("c_name", T.StringType()),
        T.StructField("contact", T.StringType()),
    ]
)

RAW_TIME = T.StructType(
    [
        T.StructField("time_id", T.StringType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("week_of_month", T.IntegerType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
)

RAW_ITEM = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("manufacture_country", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("unit", T.StringType()),
    ]
)

RAW_STORE = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("upazila", T.StringType()),
    ]
)

RAW_PAYMENT = T.StructType(
    [
        T.StructField("payment_id", T.StringType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("bank_name", T.StringType()),
    ]
)

REPORT_GRANTS = T.StructType(
    [
        T.StructField("user_name", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_sales": RAW_SALES,
    "raw_customer": RAW_CUSTOMER,
    "raw_time": RAW_TIME,
    "raw_item": RAW_ITEM,
    "raw_store": RAW_STORE,
    "raw_payment": RAW_PAYMENT,
    "report_grants": REPORT_GRANTS,
}

# Natural id of each master table.
MASTER_IDS: dict[str, str] = {
    "raw_customer": "customer_id",
    "raw_time": "time_id",
    "raw_item": "item_id",
    "raw_store": "store_id",
    "raw_payment": "payment_id",
}

# Declared lengths of text columns in characters; a description has none, all others have ID_LENGTH.
TEXT_LENGTHS: dict[str, int] = {
    "c_name": 100, "item_name": 100, "supplier": 100,
    "contact": 50, "region": 50, "district": 50, "upazila": 50,
    "manufacture_country": 50, "payment_type": 50, "bank_name": 50,
    "date_time": 30, "category": 30,
}
ID_LENGTH = 20

# The sale content: every raw_sales column but the load time.
SALE_CONTENT = [f.name for f in RAW_SALES.fields if f.name != "loaded_at"]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<raw_dir>/<name>.parquet`` with its declared schema."""
    df = spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")
    return conform(df, RAW_SCHEMAS[name])


def read_all_raw(spark: SparkSession, raw_dir: str, include_grants: bool = False) -> dict[str, DataFrame]:
    """Read the six staging tables (and report grants on request)."""
    names = [n for n in RAW_SCHEMAS if include_grants or n != "report_grants"]
    return {n: read_raw(spark, raw_dir, n) for n in names}
