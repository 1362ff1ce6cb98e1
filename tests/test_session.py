"""Session settings that jobs rely on."""

from pathlib import Path

from barlake.session import LISTING_TASKS, LOCAL_FILES, prepare_session


def test_listing_tasks_follow_the_cores_unless_set(spark):
    before = spark.conf.get(LISTING_TASKS)
    try:
        for given, wanted in (("10000", str(4 * spark.sparkContext.defaultParallelism)), ("77", "77")):
            spark.conf.set(LISTING_TASKS, given)
            assert prepare_session(spark).conf.get(LISTING_TASKS) == wanted
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set(LISTING_TASKS, before)


def test_local_files_get_no_checksum_files_unless_a_filesystem_is_set(spark, work_dir):
    before = {key: spark.conf.get(key, None) for key in LOCAL_FILES}
    try:
        for given, checksums in ((None, 0), ("org.apache.hadoop.fs.LocalFileSystem", 4)):
            for key in LOCAL_FILES:
                spark.conf.unset(key)
            if given:
                spark.conf.set("fs.file.impl", given)
                spark.conf.set("fs.file.impl.disable.cache", "true")
            path = f"{work_dir}/{checksums}"
            rows = prepare_session(spark).range(3).selectExpr("id", "id AS day")
            rows.repartition(1).write.partitionBy("day").parquet(path)
            assert spark.read.parquet(path).count() == 3
            assert len(list(Path(path).rglob("*.crc"))) == checksums  # three days and the mark of success
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
