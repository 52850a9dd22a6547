import datetime as dt

from pyspark.sql import functions as F

from tillscope.functions.dates import parse_day_first, week_label, week_start, whole_days_between
from tillscope.functions.keys import dense_keys
from tillscope.operators.warehouse import consistent_rows


def test_day_first_parsing_accepts_missing_padding_and_rejects_bad_text(spark):
    df = spark.createDataFrame(
        [("02-05-2017 04:06",), ("2-5-2017 4:06",), ("31-02-2019 10:00",), ("",), (None,), ("2017-05-02 04:06",)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_day_first(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2017, 5, 2, 4, 6)
    assert got[1] == dt.datetime(2017, 5, 2, 4, 6)
    assert got[2:] == [None, None, None, None]


def test_weeks_run_monday_to_sunday_across_year_end(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2014, 12, 29, 0, 0),), (dt.datetime(2015, 1, 4, 23, 59),), (dt.datetime(2015, 1, 5, 0, 0),)],
        "ts timestamp_ntz",
    )
    got = [r[0] for r in df.select(week_label(week_start(F.col("ts")))).collect()]
    assert got == ["2014-12-29/2015-01-04", "2014-12-29/2015-01-04", "2015-01-05/2015-01-11"]


def test_whole_days_round_down_and_ignore_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [
                (dt.datetime(2020, 1, 1, 23, 0), dt.datetime(2020, 1, 3, 1, 0)),
                (dt.datetime(2020, 3, 8, 2, 30), dt.datetime(2020, 3, 9, 2, 45)),
                (dt.datetime(2020, 3, 8, 2, 45), dt.datetime(2020, 3, 9, 2, 45)),
            ],
            "a timestamp_ntz, b timestamp_ntz",
        )
        got = [r[0] for r in df.select(whole_days_between(F.col("a"), F.col("b"))).collect()]
        assert got == [1, 1, 1]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_dense_keys_follow_binary_order_without_gaps(spark):
    ids = [f"S{i}" for i in range(1, 120)]
    df = spark.createDataFrame([(i,) for i in ids], "store_id string")
    keyed = {r["store_id"]: r["store_key"] for r in dense_keys(df, "store_id", "store_key", partitions=5).collect()}
    expected = {v: k + 1 for k, v in enumerate(sorted(ids))}
    assert keyed == expected
    assert keyed["S100"] < keyed["S99"]


def test_conflicting_master_rows_drop_the_id_and_copies_collapse(spark):
    df = spark.createDataFrame(
        [("C1", "Ann", None), ("C1", "Ann", None), ("C2", "Bo", "x"), ("C2", "BO", "x"), ("C3", None, None)],
        "customer_id string, customer_name string, contact string",
    )
    got = sorted(r["customer_id"] for r in consistent_rows(df, "customer_id").collect())
    assert got == ["C1", "C3"]
