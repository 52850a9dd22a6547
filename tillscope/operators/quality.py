"""Data quality audits: key violations, orphans, parse failures, load behaviour.

The warehouse never rejects a load: it leaves bad rows out and these
audits say which and why.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_day_first, week_start
from ..sources.raw import ID_LENGTH, MASTER_IDS, SALE_CONTENT, TEXT_LENGTHS
from .warehouse import SALE_CHECKS


# Reference SQL (DuckDB, over views named as the raw tables) of the two raw-table audits.
SALES_REDELIVERY_AUDIT_SQL = """
WITH g AS (
  SELECT order_id, payment_id, customer_id, time_id, item_id, store_id, quantity, unit, unit_price, total_price,
         loaded_at, count(*) AS c
  FROM raw_sales
  GROUP BY ALL
),
m AS (
  SELECT *, loaded_at > min(loaded_at) OVER (
    PARTITION BY order_id, payment_id, customer_id, time_id, item_id, store_id, quantity, unit, unit_price, total_price
  ) AS later
  FROM g
)
SELECT loaded_at, CAST(sum(c) AS BIGINT) AS rows, CAST(sum(c - 1) AS BIGINT) AS repeated_in_load,
       CAST(sum(CASE WHEN later THEN c ELSE 0 END) AS BIGINT) AS redelivered
FROM m GROUP BY loaded_at
"""

UNIQUE_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, {id_col} AS id, CAST(count(*) AS BIGINT) AS n,
       CAST(count(DISTINCT t) AS BIGINT) AS n_distinct
FROM (SELECT {id_col}, {table} AS t FROM {table}) GROUP BY {id_col} HAVING count(*) >= 2"""
    for table, id_col in MASTER_IDS.items()
)


def unique_key_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """table_name, id, n, n_distinct for every master id on two or more rows."""
    parts = []
    for table, id_col in MASTER_IDS.items():
        df = raw[table]
        whole = F.struct(*[F.col(c) for c in df.columns])
        parts.append(
            df.groupBy(F.col(id_col).alias("id"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(whole).alias("n_distinct"))
            .where(F.col("n") >= 2)
            .select(F.lit(table).alias("table_name"), "id", "n", "n_distinct")
        )
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(judged: DataFrame) -> DataFrame:
    """foreign_key, n: rows (redeliveries removed) whose non-null id names no master row."""
    kept = judged.where(~F.col("redelivered"))
    counts = kept.agg(
        *[
            F.count_if(F.col(id_col).isNotNull() & F.col(key_col).isNull()).alias(id_col)
            for id_col, key_col in SALE_CHECKS
        ]
    )
    stack = ", ".join(f"'{c}', `{c}`" for c, _ in SALE_CHECKS)
    return counts.selectExpr(f"stack({len(SALE_CHECKS)}, {stack}) AS (foreign_key, n)")


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls, distinct values and too long texts of each column, from one reading of the table.

    Equal values of a column are counted before anything is shuffled.
    """
    limits = {
        f.name: TEXT_LENGTHS.get(f.name, ID_LENGTH)
        for f in df.schema.fields
        if f.dataType == T.StringType() and f.name != "description"
    }
    limit = F.create_map(*[F.lit(v) for pair in limits.items() for v in pair])[F.col("column_name")]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
    values = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return values.groupBy(F.lit(table).alias("table_name"), "column_name").agg(
        F.sum("n").alias("row_count"),
        total(F.col("value").isNull()).alias("nulls"),
        F.count("value").alias("distinct_values"),
        total(F.char_length("value") > limit).alias("too_long"),
    )


def warehouse_audit(raw: dict[str, DataFrame], key_violations: DataFrame, unmatched: DataFrame) -> DataFrame:
    """The profile of every column of the ``raw`` tables, with what the key audits found.

    ``conflicting_ids`` counts ids with different rows, for the id of a master
    table, and ``unmatched_rows`` sale rows that name no master row, for each id
    in them; both are null elsewhere. A column of an empty table has no row.
    """
    profiles = reduce(DataFrame.unionByName, [column_profile(df, name) for name, df in raw.items()])
    ids = profiles.sparkSession.createDataFrame(list(MASTER_IDS.items()), "table_name string, column_name string")
    conflicts = key_violations.where("n_distinct > 1").groupBy("table_name").agg(F.count("*").alias("conflicting_ids"))
    conflicts = ids.join(conflicts, "table_name", "left").na.fill(0)
    unmatched = unmatched.select(F.lit("raw_sales").alias("table_name"), F.col("foreign_key").alias("column_name"), F.col("n").alias("unmatched_rows"))
    column = ["table_name", "column_name"]
    return profiles.join(conflicts, column, "left").join(unmatched, column, "left").select(
        *column, "row_count", "nulls", "distinct_values", "too_long", "conflicting_ids", "unmatched_rows"
    )


def orphan_customer_count(judged: DataFrame) -> DataFrame:
    """invalid_customers: rows (redeliveries removed) with a null or unknown customer."""
    kept = judged.where(~F.col("redelivered"))
    return kept.agg(F.count_if(F.col("customer_key").isNull()).alias("invalid_customers"))


def time_parse_failures(raw_time: DataFrame) -> DataFrame:
    """time_id, date_time of every raw time row whose text does not parse (repeats kept)."""
    return raw_time.where(parse_day_first(F.col("date_time")).isNull()).select("time_id", "date_time")


def sales_redelivery_audit(raw_sales: DataFrame) -> DataFrame:
    """loaded_at, rows, repeated_in_load, redelivered per weekly load.

    Identical rows are first counted per load; the window then runs over
    those groups (one per distinct content and load), hashed on all columns.
    """
    groups = raw_sales.groupBy(*SALE_CONTENT, "loaded_at").agg(F.count(F.lit(1)).alias("c"))
    first_load = F.min("loaded_at").over(Window.partitionBy(*SALE_CONTENT))
    marked = groups.withColumn("later", F.col("loaded_at") > first_load)
    return marked.groupBy("loaded_at").agg(
        F.sum("c").alias("rows"),
        F.sum(F.col("c") - 1).alias("repeated_in_load"),
        F.sum(F.when(F.col("later"), F.col("c")).otherwise(0)).alias("redelivered"),
    )


def late_arrival_report(judged: DataFrame) -> DataFrame:
    """lateness_weeks, rows, total_price: how many weeks after its sale week a line loaded.

    Over rows whose time id names a time dimension row, redeliveries removed.
    0 means loaded before the Monday after the following one.
    """
    rows = judged.where(~F.col("redelivered") & F.col("time_key").isNotNull())
    week_end = F.date_add(week_start(F.col("order_date")), 7).cast("timestamp_ntz")
    elapsed = F.col("loaded_at") - week_end
    days = F.extract(F.lit("DAY"), elapsed).cast("bigint")
    floor_days = F.when(elapsed < F.make_dt_interval(days), days - 1).otherwise(days)
    weeks = F.floor(floor_days / F.lit(7)).cast("bigint")
    return rows.groupBy(weeks.alias("lateness_weeks")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("total_price"), F.lit(0).cast("decimal(20,2)")).alias("total_price"),
    )
