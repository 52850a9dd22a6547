"""Streaming ingest of weekly sale loads, exactly once across restarts.

Loads land as Parquet files in a folder. ``SalesStream`` reads them with
Structured Streaming and handles each micro-batch in ``foreachBatch``:

1. rows are judged by the fact rules: a row equal (but for ``loaded_at``) to a
   row of an earlier load is a redelivery; a row with a null or unknown id goes
   to the quarantine with its reason; the rest are valid;
2. the rows received, with ids of their contents, valid rows and quarantined rows
   are appended to tables partitioned by batch id;
3. three states (customers by region, daily revenue, item counts), from which all
   views are read, are updated by merging the previous snapshot with the batch's
   contribution.

Files may be read in any order and in any number at a time. When an earlier load
comes after a later one, its rows overtake their copies from the later load:
these turn into redeliveries, and the states lose what they had added.

Every write of batch ``k`` overwrites only partition ``batch_id=k`` and reads
no later partition, so a batch that is replayed after a failure
writes exactly what it wrote before: no loss and no double counting. Spark's
own checkpoint records which files each batch holds.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ..functions.dates import local_time, week_label, week_start, whole_days_between
from ..operators import flat, warehouse
from ..settings import shuffle_partitions
from ..sources.raw import RAW_SALES, SALE_CONTENT

LATE_AFTER = _dt.timedelta(days=28)
SALE_COLUMNS = [f.name for f in RAW_SALES.fields]
# What the fact keeps of a valid sale: the delivered columns, its keys and what the views are built from.
KEPT = list(dict.fromkeys([*SALE_COLUMNS, *warehouse.FACT_COLUMNS, "order_date", "region", "item_name"]))


def content_id() -> Column:
    """128 bits that stand for everything in a sale row but its load time; nulls count as values of their own."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in SALE_CONTENT])
    return F.struct(F.xxhash64(nulls, *SALE_CONTENT).alias("a"), F.xxhash64(F.lit("b"), nulls, *SALE_CONTENT).alias("b"))


def total(money: str) -> Column:
    """The sum of a money column, 0 where it has no value."""
    return F.coalesce(F.sum(money), F.lit(0).cast("decimal(20,2)"))


class SalesStream:
    """Micro-batch ingest of sale loads from ``landing_dir`` into tables under ``state_dir``."""

    def __init__(self, spark: SparkSession, landing_dir: str, state_dir: str, dims: dict[str, DataFrame]):
        self.spark = spark
        self.landing_dir = landing_dir.rstrip("/")
        self.state_dir = state_dir.rstrip("/")
        self._given_dims = dims

    @cached_property
    def dims(self) -> dict[str, DataFrame]:
        """The dimensions; times, the largest one, are shuffled once and not again for each batch."""
        times = self._given_dims["dim_time"].repartition(shuffle_partitions(self.spark), "time_id").persist()
        times.count()  # joins use the partitioning of a cached table only after it is filled
        return self._given_dims | {"dim_time": times}

    # ------------------------------------------------------------------ storage

    def _path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Replace the partition of ``batch_id``, written by its path, as Spark would sort rows to find partitions."""
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{self._path(name)}/batch_id={batch_id}")

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self._path(name))
        except AnalysisException:
            return None

    def _before(self, name: str, batch_id: int) -> DataFrame | None:
        """All delta rows written by batches before ``batch_id``."""
        df = self._read(name)
        return None if df is None else df.where(F.col("batch_id") < batch_id).drop("batch_id")

    def _of_batch(self, name: str, batch_id: int) -> DataFrame:
        """The rows that ``batch_id`` wrote."""
        return self._read(name).where(F.col("batch_id") == batch_id).drop("batch_id")

    def _snapshot(self, name: str, batch_id: int) -> DataFrame | None:
        """The state snapshot as of the batch before ``batch_id``."""
        df = self._read(name)
        if df is None:
            return None
        last = df.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        return None if last is None else df.where(F.col("batch_id") == last).drop("batch_id")

    def latest(self, name: str) -> DataFrame | None:
        return self._snapshot(name, 1 << 62)

    def all_deltas(self, name: str) -> DataFrame | None:
        return self._before(name, 1 << 62)

    # ------------------------------------------------------------------ stream

    def start(self, checkpoint: str, files_per_batch: int = 64, available_now: bool = True) -> StreamingQuery:
        """Start the stream; with ``available_now`` it stops after the landed files."""
        source = (
            self.spark.readStream.schema(RAW_SALES)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(self.landing_dir)
        )
        writer = source.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._process(batch.select(*[f.name for f in RAW_SALES.fields]), int(batch_id))

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self._write(batch.withColumn("content", content_id()), "received", batch_id)
        self._write(self._repeated(batch_id), "repeated", batch_id)
        # A load may arrive in several batches, so only an earlier load makes a row a redelivery.
        again = F.coalesce(F.least("load", "known_load") < F.col("loaded_at"), F.lit(False))
        rows = self._of_batch("received", batch_id).join(self._of_batch("repeated", batch_id), "content", "left")
        marked = rows.select(*SALE_COLUMNS, again.alias("redelivered"))
        judged = warehouse.judge_marked(marked, self.dims).select(*KEPT, "reason").persist()
        try:
            self._write(judged.where(F.col("reason").isNull()).drop("reason"), "fact", batch_id)
            self._write(judged.where(F.col("reason").isNotNull()).select(*SALE_COLUMNS, "reason"), "quarantine", batch_id)
        finally:
            judged.unpersist()
        # The states read only the columns they need of the written rows.
        self._update_states(self._of_batch("fact", batch_id), self._taken_back(batch_id), batch_id)

    def _repeated(self, batch_id: int) -> DataFrame:
        """Contents of the batch that came in more than one load, with its own and the known first ``load``.

        Only ids and load times are shuffled to find these few, not the sales.
        """
        now = F.col("batch_id") == batch_id
        loads = self._read("received").where(F.col("batch_id") <= batch_id).groupBy("content").agg(
            F.min(F.when(now, F.col("loaded_at"))).alias("load"),
            F.min(F.when(~now, F.col("loaded_at"))).alias("known_load"),
            F.max(F.when(now, F.col("loaded_at"))).alias("last"),
        )
        several = F.least("load", "known_load") < F.greatest("last", "known_load")
        return loads.where(F.col("load").isNotNull() & several).drop("last")

    @staticmethod
    def _overtaken(repeated: DataFrame) -> DataFrame:
        """Contents and load times of rows whose copies of an earlier load came in a later batch."""
        return repeated.where(F.col("load") < F.col("known_load")).select("content", F.col("known_load").alias("loaded_at"))

    def _taken_back(self, batch_id: int) -> DataFrame | None:
        """Fact rows of earlier batches whose contents this batch brings from an earlier load."""
        fact, now = self._before("fact", batch_id), self._overtaken(self._of_batch("repeated", batch_id))
        return None if now.isEmpty() else fact.withColumn("content", content_id()).join(now, ["content", "loaded_at"], "left_semi").drop("content")

    # ------------------------------------------------------------------ states

    def _merge(self, name: str, batch_id: int, part: DataFrame, keys: list[str], aggs) -> None:
        """Write the state with ``part`` added, whose rows are aggregated together with the state's own."""
        prev = self._snapshot(name, batch_id)
        both = part if prev is None else prev.select(*part.columns).unionByName(part)
        merged = both.groupBy(*keys).agg(*aggs)
        # Keep the state's types fixed: a sum of decimals would widen every batch.
        types = {f.name: f.dataType for f in part.schema.fields}
        cols = [
            F.col(c).cast(types[c]).alias(c) if isinstance(types[c], (T.DecimalType, T.LongType)) else F.col(c)
            for c in merged.columns
        ]
        self._write(merged.select(*cols), name, batch_id)

    def _update_states(self, valid: DataFrame, taken_back: DataFrame | None, batch_id: int) -> None:
        """Merge the batch into the states.

        Rows taken back count less. Their contents stay, by copies of an earlier
        load, so the first and last dates and the distinct keys stay as well.
        """
        counted = valid.withColumn("lines", F.lit(1))
        if taken_back is not None:
            less = taken_back.withColumn("lines", F.lit(-1)).withColumn("total_price", (-F.col("total_price")).cast("decimal(10,2)"))
            counted = counted.unionByName(less)

        order_lines = F.when(F.col("order_id").isNotNull(), F.col("lines")).otherwise(0)
        customers = counted.select(
            "customer_id",
            "region",
            F.col("order_date").alias("first_sale"),
            F.col("order_date").alias("last_sale"),
            order_lines.cast("bigint").alias("frequency"),
            F.coalesce("total_price", F.lit(0)).cast("decimal(20,2)").alias("monetary"),
        )
        self._merge("customers", batch_id, customers, ["customer_id", "region"], [
            F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale"),
            F.sum("frequency").alias("frequency"), F.sum("monetary").alias("monetary"),
        ])

        revenue = F.col("total_price").cast("decimal(20,2)").alias("revenue")
        daily = counted.select(F.to_date("order_date").alias("order_date"), "region", revenue)
        self._merge("daily", batch_id, daily, ["order_date", "region"], [F.sum("revenue").alias("revenue")])

        monday = week_start(F.col("order_date")).alias("monday")
        self._write(valid.where(F.col("order_id").isNotNull()).select(monday, "order_id").distinct(), "weekly_orders", batch_id)

        items = counted.where(F.col("item_name").isNotNull()).select("item_name", F.col("lines").cast("bigint").alias("lines"))
        self._merge("items", batch_id, items, ["item_name"], [F.sum("lines").alias("lines")])

    # ------------------------------------------------------------------ views

    def _valid(self) -> DataFrame:
        """All valid rows, without those that an earlier load has overtaken."""
        fact, overtaken = self.all_deltas("fact"), self._overtaken(self.all_deltas("repeated"))
        if overtaken.isEmpty():
            return fact
        return fact.withColumn("content", content_id()).join(overtaken, ["content", "loaded_at"], "left_anti").drop("content")

    def fact(self) -> DataFrame:
        return warehouse.fact_sales_of_valid(self._valid())

    def quarantine(self) -> DataFrame:
        """Every row left out of the fact, with its first reason."""
        rows, overtaken = self.all_deltas("quarantine"), self._overtaken(self.all_deltas("repeated"))
        if not overtaken.isEmpty():
            rows = rows.withColumn("content", content_id())
            fact = self.all_deltas("fact").withColumn("content", content_id())
            taken_back = fact.join(overtaken, ["content", "loaded_at"], "left_semi")
            rows = rows.unionByName(taken_back.withColumn("reason", F.lit("redelivered")).select(*rows.columns))
            late = overtaken.distinct().withColumn("late", F.lit("redelivered"))
            rows = rows.join(late, ["content", "loaded_at"], "left").withColumn("reason", F.coalesce("late", "reason"))
        return rows.select(*SALE_COLUMNS, "reason")

    def first_purchase(self) -> DataFrame:
        return self.latest("customers").groupBy("customer_id").agg(F.min("first_sale").alias("first_purchase_date"))

    def latest_region(self) -> DataFrame:
        pick = flat.latest_first_order("last_sale", "region")
        return self.latest("customers").groupBy("customer_id").agg(F.min(pick).alias("pick")).select(
            "customer_id", F.col("pick.r").alias("region")
        )

    def rfm_metrics(self) -> DataFrame:
        state = self.latest("customers")
        top = state.agg(F.max("last_sale")).first()[0]
        ref = local_time(top + _dt.timedelta(days=1))
        return state.groupBy("customer_id").agg(
            whole_days_between(F.max("last_sale"), ref).alias("recency"),
            F.sum("frequency").cast("bigint").alias("frequency"),
            F.sum("monetary").cast("decimal(20,2)").alias("monetary"),
        )

    def sales_daily(self) -> DataFrame:
        return self.latest("daily").select("order_date", "region", F.col("revenue").cast("decimal(20,2)").alias("revenue"))

    def weekly_sales_summary(self) -> DataFrame:
        monday = week_start(F.col("order_date")).alias("monday")
        revenue = self.latest("daily").groupBy(monday).agg(total("revenue").alias("revenue"))
        orders = self.all_deltas("weekly_orders").groupBy("monday").agg(F.count_distinct("order_id").alias("total_orders"))
        return revenue.join(orders, "monday", "left").select(
            week_label(F.col("monday")).alias("week"),
            F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
            F.col("revenue").cast("decimal(20,2)").alias("total_revenue"),
        )

    def top_items(self, n: int = 30) -> DataFrame:
        counts = self.latest("items")
        top = counts.orderBy(F.desc("lines"), F.asc("item_name")).limit(n)
        w = Window.orderBy(F.desc("lines"), F.asc("item_name"))
        return top.select(F.row_number().over(w).alias("rank"), "item_name", F.col("lines").cast("bigint"))

    def kpi_summary(self) -> DataFrame:
        revenue = self.latest("daily").agg(total("revenue").cast("decimal(20,2)").alias("total_revenue"))
        orders = self.all_deltas("weekly_orders").agg(F.count_distinct("order_id").alias("total_orders"))
        customers = self.latest("customers").agg(F.count_distinct("customer_id").alias("total_customers"))
        # Three one-row frames side by side.
        one = revenue.withColumn("k", F.lit(1)).join(orders.withColumn("k", F.lit(1)), "k").join(
            customers.withColumn("k", F.lit(1)), "k"
        )
        return one.select(
            "total_revenue",
            "total_orders",
            "total_customers",
            F.when(F.col("total_orders") > 0, F.col("total_revenue").cast("double") / F.col("total_orders")).alias(
                "revenue_per_order"
            ),
        )

    def late_rows(self) -> DataFrame:
        """Lines sold before (latest valid sale time of earlier loads) - 28 days."""
        valid = self._valid()
        earlier = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
        # One row per load: the window runs over a handful of rows.
        marks = (
            valid.groupBy("loaded_at")
            .agg(F.max("order_date").alias("load_max"))
            .select("loaded_at", (F.max("load_max").over(earlier) - F.expr(f"INTERVAL {LATE_AFTER.days} DAYS")).alias("watermark"))
        )
        return (
            valid.join(marks, "loaded_at")
            .where(F.col("order_date") < F.col("watermark"))
            .select("order_id", "customer_id", F.col("order_date").alias("sale_time"), "loaded_at")
        )
