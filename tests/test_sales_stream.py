import datetime as dt
import time
from decimal import Decimal

import pytest

from tillscope.operators import warehouse
from tillscope.plans.star import build_dimensions
from tillscope.sources.raw import RAW_SCHEMAS
from tillscope.streaming.sales_stream import SalesStream

LOADS = [dt.datetime(2020, 1, 6, 3), dt.datetime(2020, 3, 9, 3), dt.datetime(2020, 3, 16, 3)]


@pytest.fixture
def dims(spark):
    # Made-up master rows for the test.
    rows = {
        "raw_customer": [("C1", "Ann", "a@x.test")],
        "raw_time": [("T1", "2-1-2020 10:00", 10, 2, 1, 1, 1, 1, 2020), ("T2", "5-3-2020 10:00", 10, 5, 1, 10, 3, 1, 2020)],
        "raw_item": [("I1", "Tea", "Drinks", None, None, None, None, "ea")],
        "raw_store": [("S1", "EAST", "D", "U")],
        "raw_payment": [("P1", "cash", "None")],
    }
    return build_dimensions({name: spark.createDataFrame(own, RAW_SCHEMAS[name]) for name, own in rows.items()})


def _sale(order, time, load):
    return (order, "P1", "C1", time, "I1", "S1", 1, "ea", None, None, LOADS[load])


def test_a_load_split_over_batches_and_restarts_is_judged_as_one(spark, dims, tmp_path):
    landings = [
        [_sale("O1", "T1", 0)],
        [_sale("O1", "T1", 0), _sale("O2", "T2", 1)],  # the rest of the first load repeats its line
        [_sale("O3", "T1", 1), _sale("O1", "T1", 2), _sale("O4", "T1", 2)],
    ]
    for rows in landings:
        sales = spark.createDataFrame(rows, RAW_SCHEMAS["raw_sales"])
        sales.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        stream = SalesStream(spark, f"{tmp_path}/landing", f"{tmp_path}/state", dims)
        stream.start(f"{tmp_path}/checkpoint").awaitTermination()
    assert sorted(r["order_id"] for r in stream.fact().collect()) == ["O1", "O1", "O2", "O3", "O4"]
    assert [(r["order_id"], r["reason"]) for r in stream.quarantine().collect()] == [("O1", "redelivered")]
    # Only the last load comes after one whose sales are over 28 days younger than its own.
    assert [r["order_id"] for r in stream.late_rows().collect()] == ["O4"]


def test_loads_read_out_of_order_count_each_sale_once(spark, dims, tmp_path):
    sold = lambda order, time, load: (*_sale(order, time, load)[:9], Decimal(7), LOADS[load])
    unknown = ("O9", "P1", None, "T1", "I1", "S1", 1, "ea", None, None)
    files = [  # the latest load lands first; each file is a batch of its own
        [sold("O1", "T1", 2), sold("O1", "T1", 2), sold("O2", "T2", 2), (*unknown, LOADS[2])],
        [sold("O1", "T1", 1), sold("O3", "T1", 1), (*unknown, LOADS[1])],
        [sold("O1", "T1", 0), sold("O3", "T1", 0), sold("O3", "T1", 0)],
    ]
    for rows in files:
        spark.createDataFrame(rows, RAW_SCHEMAS["raw_sales"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        time.sleep(1.1)  # the stream takes files by age
    stream = SalesStream(spark, f"{tmp_path}/landing", f"{tmp_path}/state", dims)
    stream.start(f"{tmp_path}/checkpoint", files_per_batch=1).awaitTermination()
    assert sorted(r["order_id"] for r in stream.fact().collect()) == ["O1", "O2", "O3", "O3"]
    reasons = sorted((r["order_id"], r["loaded_at"], r["reason"]) for r in stream.quarantine().collect())
    assert reasons == [
        ("O1", LOADS[1], "redelivered"), ("O1", LOADS[2], "redelivered"), ("O1", LOADS[2], "redelivered"),
        ("O3", LOADS[1], "redelivered"), ("O9", LOADS[1], "null_customer_id"), ("O9", LOADS[2], "redelivered"),
    ]
    assert tuple(stream.kpi_summary().first())[:3] == (28, 3, 1)
    assert stream.rfm_metrics().first()["frequency"] == 4
    assert stream.top_items().first()["lines"] == 4
    assert sum(r["revenue"] for r in stream.sales_daily().collect()) == 28
    assert {r["total_orders"]: r["total_revenue"] for r in stream.weekly_sales_summary().collect()} == {2: 21, 1: 7}


def test_a_repeated_batch_replaces_its_own_rows_even_by_none(spark, dims, tmp_path):
    stream = SalesStream(spark, f"{tmp_path}/landing", f"{tmp_path}/state", dims)
    stream._write(spark.range(3), "numbers", 0)
    stream._write(spark.range(5), "numbers", 1)
    stream._write(spark.range(0), "numbers", 1)
    assert stream.all_deltas("numbers").count() == stream.latest("numbers").count() == 3


def test_only_contents_of_several_loads_are_looked_up(spark, dims, tmp_path):
    stream = SalesStream(spark, f"{tmp_path}/landing", f"{tmp_path}/state", dims)
    received = lambda *rows: spark.createDataFrame([(c, LOADS[n]) for c, n in rows], "content string, loaded_at timestamp_ntz")
    stream._write(received(("old", 0), ("again", 0), ("late", 1)), "received", 0)
    stream._write(received(("new", 1), ("new", 1), ("again", 1), ("late", 0), ("both", 1), ("both", 2)), "received", 1)
    found = {r["content"]: (r["load"], r["known_load"]) for r in stream._repeated(1).collect()}
    assert found == {"again": (LOADS[1], LOADS[0]), "late": (LOADS[0], LOADS[1]), "both": (LOADS[1], None)}


def test_views_of_customers_are_read_from_one_state(spark, dims, tmp_path):
    rows = [[_sale("O1", "T1", 0), _sale("O2", "T2", 0)], [_sale("O3", "T1", 1)]]
    stream = SalesStream(spark, f"{tmp_path}/landing", f"{tmp_path}/state", dims)
    for batch_id, sales in enumerate(rows):
        stream.process_batch(spark.createDataFrame(sales, RAW_SCHEMAS["raw_sales"]), batch_id)
    written = {folder.name for folder in (tmp_path / "state").iterdir()}
    assert written == {"received", "repeated", "fact", "quarantine", "customers", "daily", "weekly_orders", "items"}
    assert tuple(stream.first_purchase().first()) == ("C1", dt.datetime(2020, 1, 2, 10))
    assert tuple(stream.latest_region().first()) == ("C1", "EAST")
    assert tuple(stream.rfm_metrics().first()) == ("C1", 1, 3, 0)


def test_only_sales_are_shuffled_to_find_their_times(spark, dims, tmp_path):
    stream = SalesStream(spark, f"{tmp_path}/landing", f"{tmp_path}/state", dims)
    sales = spark.createDataFrame([_sale("O1", "T1", 0), _sale("O2", "T9", 0)], RAW_SCHEMAS["raw_sales"])
    timed = warehouse._with_times(sales, stream.dims)
    plan = timed._jdf.queryExecution().executedPlan().toString()
    assert sum("hashpartitioning(time_id" in line and "ENSURE_REQUIREMENTS" in line for line in plan.splitlines()) == 1
    assert {r["order_id"]: r["time_key"] for r in timed.collect()} == {"O1": 1, "O2": None}


def test_a_state_is_aggregated_once(spark, dims, tmp_path, monkeypatch):
    stream, parts = SalesStream(spark, f"{tmp_path}/landing", f"{tmp_path}/state", dims), {}
    merge = stream._merge
    monkeypatch.setattr(stream, "_merge", lambda name, batch, part, *how: (parts.update({name: part.count()}), merge(name, batch, part, *how)))
    sales = spark.createDataFrame([_sale("O1", "T1", 0), _sale("O2", "T1", 0)], RAW_SCHEMAS["raw_sales"])
    stream.process_batch(sales, 0)
    assert parts == {"customers": 2, "daily": 2, "items": 2}
    assert stream.top_items().first()["lines"] == 2
