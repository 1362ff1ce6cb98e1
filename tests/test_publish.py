"""Published names keep their content until the new one is complete."""

import pytest
from pyspark.sql import functions as F

from barlake.plans.publish import publish


def content(spark, *names):
    return [sorted(tuple(r) for r in spark.table(n).collect()) for n in names]


def test_names_change_together_or_not_at_all(spark, work_dir):
    first, second = spark.range(3).withColumn("day", F.lit(1)), spark.range(5).withColumn("day", F.lit(2))
    publish(spark, {"shown_a": first, "shown_b": first}, work_dir, ["day"])
    old = content(spark, "shown_a", "shown_b")
    reader = spark.table("shown_a")
    broken = second.withColumn("id", F.raise_error(F.lit("bad row")).cast("long"))
    with pytest.raises(Exception, match="bad row"):
        publish(spark, {"shown_a": second, "shown_b": broken}, work_dir, ["day"])
    assert content(spark, "shown_a", "shown_b") == old
    publish(spark, {"shown_a": second, "shown_b": second.limit(0)}, work_dir)
    assert [len(rows) for rows in content(spark, "shown_a", "shown_b")] == [5, 0]
    assert reader.count() == 3  # a query that began before goes on


def test_a_failed_change_of_names_is_undone(spark, work_dir, monkeypatch):
    from barlake.plans import publish as module
    publish(spark, {"undone_a": spark.range(1)}, work_dir)
    show = module._show

    def fails_for_b(session, name, table):
        if name == "undone_b":
            raise RuntimeError("catalog is away")
        show(session, name, table)

    monkeypatch.setattr(module, "_show", fails_for_b)
    with pytest.raises(RuntimeError):
        publish(spark, {"undone_a": spark.range(2), "undone_b": spark.range(2)}, work_dir)
    assert spark.table("undone_a").count() == 1 and not spark.catalog.tableExists("undone_b")


def test_foreign_tables_are_left_alone(spark, work_dir):
    spark.range(4).write.option("path", f"{work_dir}/own").saveAsTable("someones_table")
    with pytest.raises(ValueError):
        publish(spark, {"someones_table": spark.range(1)}, work_dir)
    assert spark.table("someones_table").count() == 4


def test_later_tables_are_built_from_those_written_before(spark, work_dir):
    # Random values differ when they are computed again.
    drawn = spark.range(20).select("id", F.rand().alias("value"))
    publish(spark, {"drawn_a": drawn, "drawn_b": lambda new: new["drawn_a"].where("id < 5")}, work_dir)
    assert spark.table("drawn_b").count() == 5
    assert spark.table("drawn_b").exceptAll(spark.table("drawn_a")).count() == 0
