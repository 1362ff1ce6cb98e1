"""Averages that follow late and revised bars as files arrive, without reading history again."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barlake import schemas
from barlake.functions.parsing import bar_time
from barlake.operators.averages import EXACT_SUM_TYPE
from barlake.operators.normalize import normalize_bars
from barlake.session import share_package
from barlake.streaming.renewed import Renewal, renewed
from barlake.streaming.sources import landed_files_stream, run_until_drained

# The delivery that counts for every bar of a symbol and year.
_BARS = "ts array<bigint>, ingest_seq array<bigint>, value array<double>"
_CHANGES = "data_type string, symbol string, value double, bars bigint"
_SUMS = f"data_type string, symbol string, bars bigint, exact {EXACT_SUM_TYPE}, too_large bigint, plain double"


def value_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Values that enter (``bars`` 1) and leave (-1) the average with new deliveries.

    A bar's delivery with the largest (ingest_seq, value) counts, nulls lowest; the
    clean tables keep one with the same value. A delivery taken before changes nothing.
    """
    columns = ["ts", "ingest_seq", "value"]
    held = pd.DataFrame(dict(zip(columns, state.get if state.exists else ([], [], []))))
    held = held.astype({"ts": "int64", "ingest_seq": "int64", "value": "float64"})
    rows = pd.concat([held, *[b[columns] for b in batches]])
    best = rows.sort_values(columns, na_position="first").drop_duplicates("ts", keep="last")
    state.update(tuple(best[c].tolist() if c != "value" else [None if pd.isna(v) else v for v in best[c]]
                       for c in columns))
    both = best.merge(held, on="ts", how="left", suffixes=("", "_before"), indicator=True)
    known = both["_merge"] == "both"
    same = known & ((both["value"] == both["value_before"]) | (both["value"].isna() & both["value_before"].isna()))
    left = both.loc[known & ~same, "value_before"]
    entered = both.loc[~same, "value"]
    yield pd.DataFrame({"data_type": key[0], "symbol": key[1], "value": pd.concat([left, entered]),
                        "bars": [-1] * len(left) + [1] * len(entered)})


def _deliveries(bars: DataFrame) -> DataFrame:
    """What the averages need of bars: class, symbol, year, time, arrival and value."""
    ts = bar_time("data_type", "timestamp")
    return bars.select(
        "data_type", "symbol", F.year(ts).alias("year"),
        F.coalesce(F.unix_micros(ts), F.lit(0)).alias("ts"),  # bars without a time have a year of their own
        F.coalesce("ingest_seq", F.lit(-2 ** 63)).alias("ingest_seq"),
        F.when(F.col("data_type") == "equity", F.col("close")).otherwise(F.col("low")).alias("value"))


def stream_running_averages(spark: SparkSession, landing_root: str, history_path: str, table_path: str,
                            checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Keep the mean value of every symbol current; return when all files are taken.

    Files of the starting history below ``history_path`` and landed files are read
    once each. The state holds the delivery that counts for each bar, by symbol and
    year, so that a much traded symbol is spread over tasks, while daily rates aren't
    cut into many tiny groups. When a later delivery replaces it, the old value leaves the symbol's sum and the new one enters.
    :func:`running_averages` reads the result.
    """
    history = share_package(spark).readStream.schema(schemas.BARS)
    if max_files_per_trigger:
        history = history.option("maxFilesPerTrigger", str(max_files_per_trigger))
    landed = normalize_bars(landed_files_stream(spark, landing_root, max_files_per_trigger))
    changes = (_deliveries(history.parquet(history_path)).unionByName(_deliveries(landed))
               .groupBy("data_type", "symbol", "year")
               .applyInPandasWithState(value_changes, _CHANGES, _BARS, "append", GroupStateTimeout.NoTimeout))
    sums = Renewal(spark, table_path)

    def add(batch: DataFrame, batch_id: int) -> None:
        exact = F.col("value").try_cast(EXACT_SUM_TYPE)
        present = F.when(F.col("value").isNotNull(), F.col("bars")).otherwise(0)
        new = batch.select("data_type", "symbol", present.alias("bars"),
                           (exact * F.col("bars").cast("decimal(1,0)")).cast(EXACT_SUM_TYPE).alias("exact"),
                           F.when(exact.isNull(), present).otherwise(0).alias("too_large"),
                           (F.col("value") * F.col("bars")).alias("plain"))
        total = renewed(spark, table_path, _SUMS, before=batch_id).unionByName(new).groupBy(
            "data_type", "symbol").agg(*[F.sum(c).alias(c) for c in ("bars", "exact", "too_large", "plain")])
        sums.write(total.withColumn("exact", F.col("exact").cast(EXACT_SUM_TYPE)), batch_id)

    run_until_drained(changes.writeStream.outputMode("append").foreachBatch(add)
                      .option("checkpointLocation", checkpoint))


def running_averages(spark: SparkSession, table_path: str) -> DataFrame:
    """Bars with a value and their mean, per class and symbol.

    The mean is exact but for symbols that have values too large for the exact sum.
    """
    total = F.when(F.col("too_large") == 0, F.col("exact").cast("double")).otherwise(F.col("plain"))
    return renewed(spark, table_path, _SUMS).select(
        "data_type", "symbol", "bars", F.try_divide(total, "bars").alias("avg_value"))
