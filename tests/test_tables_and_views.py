import pytest

from tillscope.sources import sinks

FAILS = "if(id = 2, raise_error('stopped half-way'), id) AS id"


def test_a_failed_write_leaves_the_old_table_readable(spark):
    old = sinks.replace_table(spark.range(3), "kept_rows")
    with pytest.raises(Exception, match="stopped half-way"):
        sinks.replace_table(spark.range(9).selectExpr(FAILS), "kept_rows")
    assert spark.table("kept_rows").count() == 3
    sinks.replace_table(spark.range(5), "kept_rows")
    assert (spark.table("kept_rows").count(), old.count()) == (5, 3)  # a reader keeps its version
    sinks.replace_table(spark.range(1).selectExpr("'x' AS name"), "kept_rows")
    assert spark.table("kept_rows").columns == ["name"]


def test_namespaces_hold_tables_of_the_same_name(spark):
    sinks.replace_table(spark.range(3), "one_place.numbers")
    sinks.replace_table(spark.range(4), "other_place.numbers")
    assert spark.table("one_place.numbers").count() == 3
    assert spark.table("other_place.numbers").count() == 4


def test_appending_a_load_again_adds_nothing(spark):
    for load, rows in [("a", 3), ("b", 2), ("b", 2), ("a", 3)]:
        table = sinks.append_table(spark.range(rows), "appended_rows", load)
    assert sorted(map(tuple, table.collect())) == [(0, "a"), (0, "b"), (1, "a"), (1, "b"), (2, "a")]


def test_other_sessions_read_published_views(spark):
    sinks.publish_view(spark.range(3), "shown_rows")
    assert spark.newSession().table("shown_rows").count() == 3
    sinks.publish_view(spark.range(4), "shown_rows")
    assert spark.newSession().table("shown_rows").count() == 4
    sinks.drop_view(spark, "shown_rows")
    assert not spark.catalog.tableExists("shown_rows")
