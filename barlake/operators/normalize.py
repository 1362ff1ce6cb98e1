"""Normalising landed text rows into typed bars."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.parsing import asset_class, bar_time, parse_price, parse_volume
from barlake.schemas import BARS_COLUMNS, HISTORY_COLUMNS


def run_stamp(run_time) -> Column:
    """One ingestion time for the whole run: the given value, else now.

    ``current_timestamp()`` is folded to one constant per query, so every row
    of a run carries the same stamp.
    """
    if run_time is None:
        return F.current_timestamp()
    if isinstance(run_time, Column):
        return run_time.cast("timestamp")
    if isinstance(run_time, str):
        return F.lit(run_time).cast("timestamp")
    if isinstance(run_time, _dt.datetime) and run_time.tzinfo is None:
        # A naive datetime is wall-clock UTC, like the bar times.
        run_time = run_time.replace(tzinfo=_dt.timezone.utc)
    return F.lit(run_time).cast("timestamp")


def normalize_bars(raw: DataFrame, run_time=None, carry=()) -> DataFrame:
    """Cast prices and volume, classify the asset and stamp the run.

    One output row per input row; repeats are kept. ``timestamp``, ``symbol``
    and ``ingest_seq`` are copied unchanged; ``carry`` names extra input
    columns to keep at the end. Narrow: no shuffle.
    """
    return raw.select(
        F.col("timestamp"),
        parse_price("open").alias("open"),
        parse_price("high").alias("high"),
        parse_price("low").alias("low"),
        parse_price("close").alias("close"),
        parse_volume("volume").alias("volume"),
        F.col("symbol"),
        asset_class("symbol").alias("data_type"),
        run_stamp(run_time).alias("ingestion_time"),
        F.col("ingest_seq").cast("bigint").alias("ingest_seq"),
        *[F.col(c) for c in carry],
    )


def with_bar_date(bars: DataFrame, carry=()) -> DataFrame:
    """History layout: normalised bars plus ``date_parsed``, the bar's date.

    The bar time is parsed by asset class (strict equity form, or the first
    FX form that fits); NULL when none fits. ``carry`` names extra columns to keep.
    """
    return bars.select(
        *[F.col(c) for c in BARS_COLUMNS],
        F.to_date(bar_time("data_type", "timestamp")).alias("date_parsed"),
        *[F.col(c) for c in carry],
    ).select(*HISTORY_COLUMNS, *carry)
