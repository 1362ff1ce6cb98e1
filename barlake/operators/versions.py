"""What history held at any moment: bar versions, and landed bars that it lacks."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.parsing import bar_time
from barlake.operators.clean import FOREX_ORDER, STOCKS_ORDER, latest_delivery
from barlake.schemas import BARS_COLUMNS

BAR = ["data_type", "symbol", "ts"]
VALUES = ["open", "high", "low", "close", "volume"]


def bar_versions(history: DataFrame) -> DataFrame:
    """Every value that a bar has had, from which arrival stamp until which.

    For any stamp ``s``, the rows with ``valid_from <= s`` and ``valid_to`` NULL
    or above ``s`` are the clean tables as they stood then. Deliveries that change
    nothing add no version; a value that returns later does.
    """
    states = []
    for data_type, order in (("equity", STOCKS_ORDER), ("forex", FOREX_ORDER)):
        rows = history.where(F.col("data_type") == data_type).withColumn(
            "ts", bar_time("data_type", "timestamp"))
        state = latest_delivery(rows, [*BAR, "ingest_seq"], order[1:])
        if "volume" not in order:
            state = state.withColumn("volume", F.lit(None).cast("bigint"))
        states.append(state.select(*BAR, "ingest_seq", F.struct(*VALUES).alias("state")))
    # Both windows sort the few deliveries of one bar, in one shuffle.
    arrivals = Window.partitionBy(*BAR).orderBy("ingest_seq")
    changes = states[0].unionByName(states[1]).withColumn("_before", F.lag("state").over(arrivals)).where(
        ~F.col("state").eqNullSafe(F.col("_before")))
    return changes.select(*BAR, F.col("ingest_seq").alias("valid_from"),
                          F.lead("ingest_seq").over(arrivals).alias("valid_to"), "state.*")


def compare_landed(landed: DataFrame, history: DataFrame) -> DataFrame:
    """Each bar of normalised landed rows and of history, with how the two compare.

    ``state`` is ``landed_only``, ``history_only``, ``matching``, ``outdated`` (the
    landed values are newer) or ``superseded``. ``landed`` holds the latest landed
    row. Both sides are aggregated together, so a bar is shuffled once.
    """
    order = ["ingest_seq", "close", "open", "high", "low", "volume", "timestamp", "ingestion_time"]

    def side(bars: DataFrame, name: str) -> DataFrame:
        return bars.select("data_type", "symbol", bar_time("data_type", "timestamp").alias("ts"),
                           F.lit(name).alias("side"), F.struct(*order).alias("row")).where("ts is not null")

    both = side(landed, "landed").unionByName(side(history, "history"))
    latest = [F.max(F.when(F.col("side") == name, F.col("row"))).alias(name)
              for name in ("landed", "history")]
    equal = reduce(and_, [F.col(f"landed.{v}").eqNullSafe(F.col(f"history.{v}")) for v in VALUES])
    state = (F.when(F.col("history").isNull(), "landed_only")
             .when(F.col("landed").isNull(), "history_only")
             .when(equal, "matching")
             .when(F.col("landed.ingest_seq") > F.col("history.ingest_seq"), "outdated")
             .otherwise("superseded"))
    return both.groupBy(*BAR).agg(*latest).select(*BAR, state.alias("state"), "landed")


def bars_to_reload(compared: DataFrame) -> DataFrame:
    """The landed rows that history lacks or holds an older value of, ready to append."""
    return compared.where(F.col("state").isin("landed_only", "outdated")).select(
        "data_type", "symbol", "landed.*").select(*BARS_COLUMNS)


def reconciliation(compared: DataFrame) -> DataFrame:
    """Bars per (data_type, symbol) by how landed files and history compare."""
    states = ("landed_only", "history_only", "matching", "outdated", "superseded")
    return compared.groupBy("data_type", "symbol").agg(
        *[F.count_if(F.col("state") == s).alias(s) for s in states])
