import datetime as dt

from tillscope.operators import quality, warehouse
from tillscope.plans import incremental, reports
from tillscope.plans.star import build_dimensions, load_star, star_as_of
from tillscope.sources.raw import RAW_SCHEMAS

LOAD1 = dt.datetime(2020, 1, 6, 3, 0)
LOAD2 = dt.datetime(2020, 1, 13, 3, 0)


def _raw(spark):
    # Made-up master and sale rows for the test.
    return {
        "raw_customer": spark.createDataFrame([("C1", "Ann", "a@x.test")], RAW_SCHEMAS["raw_customer"]),
        "raw_time": spark.createDataFrame(
            [("T1", "2-1-2020 10:00", 10, 2, 1, 1, 1, 1, 2020)], RAW_SCHEMAS["raw_time"]
        ),
        "raw_item": spark.createDataFrame(
            [("I1", "Tea ", "Drinks", None, None, None, None, "ea")], RAW_SCHEMAS["raw_item"]
        ),
        "raw_store": spark.createDataFrame([("S1", "EAST", "D", "U")], RAW_SCHEMAS["raw_store"]),
        "raw_payment": spark.createDataFrame([("P1", "cash", "None")], RAW_SCHEMAS["raw_payment"]),
    }


def _sale(order, item="I1", store="S1", customer="C1", loaded=LOAD1):
    return (order, "P1", customer, "T1", item, store, 1, "ea", None, None, loaded)


def test_only_rows_naming_every_dimension_reach_the_fact(spark):
    raw = _raw(spark)
    sales = spark.createDataFrame(
        [_sale("O1"), _sale("O2", item="I9"), _sale("O3", store=None), _sale("O1"), _sale("O1", loaded=LOAD2)],
        RAW_SCHEMAS["raw_sales"],
    )
    judged = warehouse.judge_sales(sales, build_dimensions(raw))
    assert warehouse.fact_sales(judged).count() == 2  # two copies of O1 in the first load
    reasons = sorted(r["reason"] for r in warehouse.sales_quarantine(judged).collect())
    assert reasons == ["null_store_id", "redelivered", "unknown_item_id"]


def test_orphans_count_nulls_but_foreign_key_audit_lets_them_pass(spark):
    raw = _raw(spark)
    sales = spark.createDataFrame(
        [_sale("O1"), _sale("O2", customer="C2"), _sale("O3", customer=None)], RAW_SCHEMAS["raw_sales"]
    )
    judged = warehouse.judge_sales(sales, build_dimensions(raw))
    assert quality.orphan_customer_count(judged).first()["invalid_customers"] == 2
    fk = {r["foreign_key"]: r["n"] for r in quality.foreign_key_violations(judged).collect()}
    assert fk["customer_id"] == 1 and fk["item_id"] == 0


def test_sales_are_shuffled_once_by_customer_and_once_by_time(spark):
    sales = spark.createDataFrame([_sale("O1")], RAW_SCHEMAS["raw_sales"])
    plan = warehouse.judge_sales(sales, build_dimensions(_raw(spark)))._jdf.queryExecution().executedPlan().toString()
    # Sales and the dimension that they meet are each moved once; nothing is sorted for a join.
    assert plan.count("Exchange hashpartitioning(customer_id") == plan.count("Exchange hashpartitioning(time_id") == 2
    assert plan.count("Exchange hashpartitioning(") == 4 and "SortMergeJoin" not in plan


def _save(spark, folder, sales=()):
    tables = _raw(spark) | {"raw_sales": spark.createDataFrame(list(sales), RAW_SCHEMAS["raw_sales"])}
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _refuse(*_):
    raise AssertionError("sales are judged")


def test_unreadable_times_are_found_without_judging_sales(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "judge_sales", _refuse)
    assert reports.time_parse_failures(spark, _save(spark, tmp_path)).count() == 0


def test_repeated_keys_are_found_without_judging_sales(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "judge_sales", _refuse)
    assert reports.unique_key_violations(spark, _save(spark, tmp_path)).count() == 0


def test_a_past_warehouse_uses_what_today_s_judged(spark, tmp_path, monkeypatch):
    sales = [_sale("O1"), _sale("O2", item="I9"), _sale("O1", loaded=LOAD2), _sale("O3", loaded=LOAD2)]
    star = load_star(spark, _save(spark, tmp_path, sales))
    assert star.fact.count() == 2
    monkeypatch.setattr(warehouse, "judge_sales", _refuse)
    then = star_as_of(star, LOAD2)
    assert [r["order_id"] for r in then.fact.collect()] == ["O1"]
    assert then.raw["raw_sales"].count() == then.judged.count() == 2


def test_appending_many_loads_looks_for_redeliveries_once(spark, tmp_path, monkeypatch):
    mark, calls = warehouse.mark_redeliveries, []
    monkeypatch.setattr(warehouse, "mark_redeliveries", lambda rows: calls.append(1) or mark(rows))
    sales = [_sale("O1"), _sale("O1"), _sale("O1", loaded=LOAD2), _sale("O2", loaded=LOAD2), _sale("O3", item="I9", loaded=LOAD2)]
    sales = spark.createDataFrame(sales, RAW_SCHEMAS["raw_sales"])
    fact = incremental.append_loads(spark, sales, build_dimensions(_raw(spark)), str(tmp_path), loads_per_job=1)
    assert sorted(r["order_id"] for r in fact.collect()) == ["O1", "O1", "O2"]
    assert len(calls) == 1
