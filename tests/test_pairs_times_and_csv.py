"""Item pairs by region, times in other zones, and CSV that keeps empty text apart from null."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tillscope.functions.dates import parse_day_first
from tillscope.operators import basket, rfm
from tillscope.sources import sinks


def test_item_pairs_count_every_basket(spark):
    rows = [("N", "a", "x"), ("N", "a", "y"), ("N", "a", "y"), ("N", "b", "x"), ("N", "c", "x"), ("N", "c", "y"), (None, "d", "x"), (None, "d", "z"), ("N", "e", None)]
    frame = spark.createDataFrame(rows, "region string, customer_id string, item_name string")
    found = {tuple(r)[:4]: (r["support"], r["confidence"], round(r["lift"], 9)) for r in basket.item_pairs_by_region(frame).collect()}
    assert found == {
        ("N", "x", "y", 2): (2 / 3, 2 / 3, 1.0), ("N", "y", "x", 2): (2 / 3, 1.0, 1.0),
        (None, "x", "z", 1): (1.0, 1.0, 1.0), (None, "z", "x", 1): (1.0, 1.0, 1.0),
    }


def test_recency_does_not_depend_on_the_session_zone(spark):
    rows = [("a", "o1", dt.datetime(2021, 3, 13, 22), 1), ("b", "o2", dt.datetime(2021, 3, 14, 22), 1)]
    sales = spark.createDataFrame(rows, "customer_id string, order_id string, order_date timestamp_ntz, total_price int")
    zone, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(Counter((r["customer_id"], r["recency"]) for r in rfm.rfm_metrics(sales).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [Counter({("a", 2): 1, ("b", 1): 1})] * 2


def test_a_line_break_after_a_time_does_not_parse(spark):
    frame = spark.createDataFrame([("02-05-2017 04:06",), ("02-05-2017 04:06\n",)], "t string")
    assert [r[0] is None for r in frame.select(parse_day_first(F.col("t"))).collect()] == [False, True]


def test_csv_export_keeps_empty_text_and_null_apart(spark, tmp_path):
    rows = [("1", ""), ("2", None), ("3", ' "q", x '), ("4", "a\nb")]
    frame = spark.createDataFrame(rows, "k string, v string").coalesce(1)
    path = sinks.export_csv(frame, "made_up", str(tmp_path))
    assert sorted(map(tuple, sinks.read_csv_export(spark, path, frame.schema).collect())) == rows
