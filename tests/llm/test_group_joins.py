"""Joins of rows with facts about their groups."""

from pyspark.sql import functions as F

from barlake.llm.workers import HOT_SHARE, join_groups, stored


def test_large_groups_keep_every_row(spark):
    """A third of the rows in one group, pairs, single rows and null keys."""
    rows = spark.range(9000).select(F.col("id").alias("item"), F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") < 8990, F.floor(F.col("id") / 4) + 1).alias("key"))
    groups = stored(rows.where("key is not null").groupBy("key").agg(
        F.count("*").alias("n"), F.min("item").alias("first")), "test-groups")
    plain = rows.join(groups, "key", "left").select("item", "key", "n", "first")
    for how in ("inner", "left"):
        found = join_groups(rows, groups, ["key"], how).select("item", "key", "n", "first")
        wanted = plain if how == "left" else plain.where("key is not null")
        assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))
    assert groups.where(F.col("n") > 9000 * HOT_SHARE).count() < 1 / HOT_SHARE


def test_no_groups(spark):
    rows = spark.range(5).withColumnRenamed("id", "key")
    groups = stored(spark.createDataFrame([], "key long, n long"), "test-groups")
    assert join_groups(rows, groups, ["key"]).count() == 0
    assert join_groups(rows, groups, ["key"], "left").count() == 5
