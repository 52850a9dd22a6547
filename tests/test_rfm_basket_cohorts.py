import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from tillscope.operators import basket, cohorts, flat, rfm


def test_quintile_edges_and_bins_follow_interpolated_values(spark):
    values = [1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    df = spark.createDataFrame([(f"C{i}", v, v, v) for i, v in enumerate(values)],
                               "customer_id string, recency bigint, frequency bigint, monetary bigint")
    edges = rfm.quintile_edges(df)
    assert edges["frequency"] == [1.0, 2.0, 4.0, 6.0, 8.0, 10.0]
    scores = rfm.rfm_scores(df, edges).orderBy("frequency", "customer_id").collect()
    assert [r["f_score"] for r in scores] == [1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert [r["r_score"] for r in scores] == [5, 5, 5, 4, 4, 3, 3, 2, 2, 1, 1]


def test_equal_edges_fail_naming_the_measure(spark):
    df = spark.createDataFrame([(f"C{i}", v, 1 + i, 1 + i) for i, v in enumerate([1, 1, 1, 1, 2])],
                               "customer_id string, recency bigint, frequency bigint, monetary bigint")
    with pytest.raises(rfm.DuplicateEdgesError, match="recency"):
        rfm.rfm_scores(df)


def test_recency_counts_whole_days_to_one_day_after_the_latest_sale(spark):
    sales = spark.createDataFrame(
        [("A", "O1", dt.datetime(2020, 1, 1, 23, 0), 5), ("B", "O2", dt.datetime(2020, 1, 3, 1, 0), 5)],
        "customer_id string, order_id string, order_date timestamp_ntz, total_price int",
    ).withColumn("total_price", F.col("total_price").cast("decimal(10,2)"))
    got = {r["customer_id"]: r["recency"] for r in rfm.rfm_metrics(sales).collect()}
    assert got == {"A": 2, "B": 1}


def test_segment_rules_split_the_125_triples(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r int, f int, m int")
    got = {r[0]: r[1] for r in df.groupBy(rfm.segment_of(F.col("r"), F.col("f"), F.col("m"))).count().collect()}
    assert got == {"Champion": 8, "Loyal": 37, "Hibernating": 55, "Potential": 25}


def test_latest_region_ties_go_to_the_smallest_region(spark):
    t = dt.datetime(2020, 5, 1, 10, 0)
    valid = spark.createDataFrame(
        [("C1", t, "WEST"), ("C1", t, "EAST"), ("C1", t, None), ("C2", t, None)],
        "customer_id string, order_date timestamp_ntz, region string",
    )
    got = {r["customer_id"]: r["region"] for r in flat.customer_region(valid).collect()}
    assert got == {"C1": "EAST", "C2": None}


def test_rules_cover_every_split_including_multi_item_consequents(spark):
    rows = [("c1", "A"), ("c1", "B"), ("c1", "C"), ("c2", "A"), ("c2", "B"), ("c2", "C"),
            ("c3", "A"), ("c3", "B"), ("c4", "D"), ("c5", "D"), ("c6", "E")]
    items = spark.createDataFrame(rows, "customer_id string, item_name string")
    top = basket.top_items(items, 4)
    b = basket.baskets(items, top)
    n = b.count()
    assert n == 5
    sets = basket.frequent_itemsets(b, 0.03, n)
    assert sets.count() == 8
    strong = basket.strong_rules(basket.association_rule_counts(sets, n)).collect()
    assert len(strong) == 12
    assert sum(1 for r in strong if len(r["consequents"]) == 2) == 3
    c_ab = [r for r in strong if r["antecedents"] == ["C"] and r["consequents"] == ["A", "B"]][0]
    assert c_ab["support"] == pytest.approx(0.4) and c_ab["confidence"] == pytest.approx(1.0)
    assert c_ab["lift"] == pytest.approx(5 / 3)


def test_cohort_indexes_cross_year_ends(spark):
    tx = spark.createDataFrame(
        [("A", dt.datetime(2019, 12, 31)), ("A", dt.datetime(2020, 1, 1)), ("A", dt.datetime(2020, 3, 15)),
         ("B", dt.datetime(2019, 12, 1)), ("C", dt.datetime(2020, 1, 10)), ("C", dt.datetime(2020, 1, 20))],
        "customer_id string, order_date timestamp_ntz",
    )
    got = {(r[0], r[1]): (r[2], r[4]) for r in cohorts.cohort_retention(cohorts.cohort_analysis(tx)).collect()}
    assert got == {
        ("2019-12", 1): (2, 100.0), ("2019-12", 2): (1, 50.0), ("2019-12", 4): (1, 50.0), ("2020-01", 1): (1, 100.0),
    }
