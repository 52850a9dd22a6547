"""Incremental maintenance: appending weekly loads and extending the customer dimension.

``append_loads`` appends the fact one weekly load at a time. Each load's
rows are judged against the loads before it (a row equal but for
``loaded_at`` to an earlier load's row is a redelivery), which happens once for
all loads of a call, written to the
fact's partition for that load, and the load is then recorded as finished.
A restart skips finished loads and rewrites a half-done one from scratch,
so a repeated or interrupted load never duplicates rows.

``upsert_dimension`` adds new ids to an existing dimension with keys after
the current maximum; existing rows keep their keys, and a rerun with no new
ids changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.dates import local_time
from ..functions.keys import extend_keys
from ..operators import warehouse
from ..sources.kept import keep_table


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def finished_loads(spark: SparkSession, state_dir: str) -> list:
    done = _read_or_none(spark, f"{state_dir}/finished")
    return [] if done is None else sorted(r[0] for r in done.select("loaded_at").distinct().collect())


def judged_loads(raw_sales: DataFrame, dims: dict[str, DataFrame], loads: list) -> DataFrame:
    """Fact rows of ``loads`` with their ``loaded_at``, kept as a table.

    Redeliveries are judged per load against every earlier one, exactly as if the
    loads were appended one by one. The history is read once for all of them.
    """
    marked = warehouse.mark_redeliveries(raw_sales.where(F.col("loaded_at") <= local_time(loads[-1])))
    fresh = marked.where((F.col("loaded_at") >= local_time(loads[0])) & ~F.col("redelivered"))
    fact = warehouse.judge_marked(fresh, dims).where(F.col("reason").isNull())
    return keep_table(fact.select(*warehouse.FACT_COLUMNS, "loaded_at"), "judged-loads")


def append_group(spark: SparkSession, fact: DataFrame, state_dir: str, loads: list) -> None:
    """Append the fact rows of consecutive loads; record them as finished last."""
    rows = fact.where((F.col("loaded_at") >= local_time(loads[0])) & (F.col("loaded_at") <= local_time(loads[-1])))
    (
        rows.select(*warehouse.FACT_COLUMNS, F.date_format("loaded_at", "yyyyMMddHHmmss").alias("load"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load")
        .parquet(f"{state_dir}/fact")
    )
    spark.createDataFrame([(v,) for v in loads], "loaded_at timestamp_ntz").write.mode("append").parquet(
        f"{state_dir}/finished"
    )


def append_loads(
    spark: SparkSession,
    raw_sales: DataFrame,
    dims: dict[str, DataFrame],
    state_dir: str,
    stop_after: int | None = None,
    loads_per_job: int = 52,
) -> DataFrame:
    """Append every unfinished load in loaded_at order; returns the fact so far.

    Up to ``loads_per_job`` consecutive loads (a year of weekly loads) share
    one Spark job; each is still judged against all loads before it and
    recorded as finished. ``stop_after`` ends the run after that many loads
    (a planned stop; the next call resumes at the first unfinished load).
    """
    loads = sorted(r[0] for r in raw_sales.select("loaded_at").distinct().collect())
    done = set(finished_loads(spark, state_dir))
    todo = [v for v in loads if v not in done]
    if stop_after is not None:
        todo = todo[:stop_after]
    fact = judged_loads(raw_sales, dims, todo) if todo else None
    for i in range(0, len(todo), max(1, loads_per_job)):
        append_group(spark, fact, state_dir, todo[i : i + loads_per_job])
    return current_fact(spark, state_dir)


def current_fact(spark: SparkSession, state_dir: str) -> DataFrame:
    """The fact rows of finished loads only (a half-written load is not visible)."""
    fact = _read_or_none(spark, f"{state_dir}/fact")
    done = _read_or_none(spark, f"{state_dir}/finished")
    if fact is None or done is None:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in _FACT_DDL))
    tags = done.select(F.date_format("loaded_at", "yyyyMMddHHmmss").alias("load")).distinct()
    return fact.join(F.broadcast(tags), "load", "left_semi").select(*warehouse.FACT_COLUMNS)


_FACT_DDL = [
    ("order_id", "string"), ("payment_key", "bigint"), ("customer_key", "bigint"), ("time_key", "bigint"),
    ("item_key", "bigint"), ("store_key", "bigint"), ("quantity", "int"), ("unit", "string"),
    ("unit_price", "decimal(10,2)"), ("total_price", "decimal(10,2)"),
]


def upsert_dimension(existing: DataFrame, current: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Existing rows unchanged plus current rows with new ids, keyed after the maximum."""
    return extend_keys(existing, current.drop(key_col), id_col, key_col)


def upsert_dimension_table(current: DataFrame, path: str, id_col: str, key_col: str) -> DataFrame:
    """Merge ``current`` into the dimension stored at ``path``; returns the table after it.

    Only rows with new ids are appended (keys after the current maximum), so
    existing keys are never rewritten and a rerun with nothing new appends nothing.
    """
    spark = current.sparkSession
    existing = spark.read.parquet(path)
    fresh = current.drop(key_col).join(existing.select(id_col), id_col, "left_anti")
    if fresh.limit(1).count() > 0:
        top = existing.agg(F.max(key_col)).first()[0] or 0
        from ..functions.keys import dense_keys

        added = dense_keys(fresh, id_col, key_col, start=int(top) + 1)
        added.select(*existing.columns).write.mode("append").parquet(path)
    return spark.read.parquet(path)
