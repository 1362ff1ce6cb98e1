"""Planning the next fetches, and importing responses saved as files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.operators import payloads
from barlake.sources.responses import scan_plain_folders, scan_responses

REQUEST = ["function", "symbol", "interval", "outputsize"]


def last_bars(payload_rows: DataFrame) -> DataFrame:
    """Per function, symbol and interval, when a response last gave bars."""
    good = payloads.with_series(payload_rows).where(payloads.outcome() == "with_bars")
    return good.groupBy("function", "symbol", "interval").agg(F.max("fetched_at").alias("last_bars_at"))


def fetch_plan(watchlist: DataFrame, payload_rows: DataFrame, work_path: str,
               daily_quota: int = 25) -> DataFrame:
    """All watched requests in the order to fetch them, ``daily_quota`` a day.

    Those longest without bars come first; refused and broken fetches don't count.
    Rows are range-partitioned by that order and stored under ``work_path``, then
    numbered within each part, so that no task ranks all of them.
    """
    order = ["last_bars_at", *REQUEST]
    requests = payloads.request_manifest(watchlist).where("valid").select(REQUEST).distinct()
    r, b = requests.alias("r"), last_bars(payload_rows).alias("b")
    same = ((F.col("r.function") == F.col("b.function")) & (F.col("r.symbol") == F.col("b.symbol"))
            & F.col("r.interval").eqNullSafe(F.col("b.interval")))
    (r.join(b, same, "left").select("r.*", "b.last_bars_at").repartitionByRange(*order)
      .withColumn("_part", F.spark_partition_id()).write.parquet(work_path))
    placed = watchlist.sparkSession.read.parquet(work_path)
    # One row per part.
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    parts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select("_part", before.alias("_before"))
    position = F.col("_before") + F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return placed.join(parts, "_part").withColumn("position", position.cast("int")).select(
        "position", F.ceil(F.col("position") / daily_quota).cast("int").alias("plan_day"),
        *REQUEST, "last_bars_at")


def import_responses(spark: SparkSession, root: str, rejects_path: str) -> DataFrame:
    """Bar rows of all response files below ``root``.

    Files that give no bars are recorded under ``rejects_path`` with a reason code,
    never with their body, which can echo credentials.
    """
    saved = scan_responses(spark, root)
    payloads.payload_rejects(saved).write.mode("append").parquet(rejects_path)
    return payloads.payload_flatten(saved)


def import_plain_folders(spark: SparkSession, folders: Sequence[tuple[str, str, str, str]],
                         rejects_path: str) -> DataFrame:
    """Bar rows of response files that don't tell what was asked.

    ``folders`` lists (path, function, symbol, interval), which come back unchanged.
    Files that give no bars are recorded under ``rejects_path`` with a reason code.
    """
    parsed = payloads.with_series(scan_plain_folders(spark, folders))
    (parsed.withColumn("reason", payloads.outcome()).where("reason <> 'with_bars'")
           .select("function", "symbol", "interval", "file", "reason").write.mode("append").parquet(rejects_path))
    return payloads.explode_entries(parsed, ["function", "symbol", "interval"])
