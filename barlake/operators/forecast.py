"""How likely a new historical low is soon, learned from how often one followed in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.series import SERIES

AHEAD_ROWS = 20
SPLIT_DATE = "2024-01-01"

# Days are alike if they are about as far above their low, measured in the recent moves
# of their series, and if the value has risen or fallen of late.
DISTANCE_STEPS = (0.0, 0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 4.0, 6.0, 9.0)
VOLATILITY_ROWS = 60

# Weight of the overall share of new lows, in days, for groups with few learning days.
PRIOR_DAYS = 50


def _with_features(daily: DataFrame, ahead: int) -> DataFrame:
    """Days with their group of alike days, and whether a new low followed."""
    order = Window.partitionBy(*SERIES).orderBy("date_parsed")
    recent = order.rowsBetween(1 - VOLATILITY_ROWS, 0)
    later = order.rowsBetween(1, ahead)
    rows = daily.where(F.col("last_value") > 0).select(*SERIES, "date_parsed", F.col("last_value").alias("value"))
    rows = rows.select(
        "*", F.min("value").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_low"),
        F.ln(F.col("value") / F.lag("value").over(order)).alias("_move"),
        F.ln(F.col("value") / F.lag("value", ahead).over(order)).alias("_trend"),
        F.min("value").over(later).alias("_next_low"), F.lead("date_parsed", ahead).over(order).alias("_known_on"))
    # The usual move in the time ahead, from the squares of recent daily moves.
    usual = F.sqrt(F.avg(F.col("_move") * F.col("_move")).over(recent) * ahead)
    distance = F.try_divide(F.ln(F.col("value") / F.col("_low")), usual)
    step = F.size(F.filter(F.lit(list(DISTANCE_STEPS)), lambda s: s < distance))
    return rows.select(
        *SERIES, "date_parsed", "value", "_known_on",
        F.when(distance.isNull(), -1).otherwise(step).alias("_distance"),
        F.coalesce(F.signum("_trend").cast("int"), F.lit(0)).alias("_direction"),
        F.when(F.col("_known_on").isNotNull(), F.col("_next_low") < F.col("_low")).alias("new_low"))


def new_low_forecast(daily: DataFrame, split_date: str = SPLIT_DATE, ahead: int = AHEAD_ROWS) -> DataFrame:
    """For each day from ``split_date`` on, the chance of a new low in the next ``ahead`` rows.

    ``daily`` is the daily series. The chance is the share of alike days that were
    followed by a new low, among days whose outcome was known before ``split_date``; so
    nothing later is used. ``new_low`` tells what came, or is null where it is still
    open. Without any learning day the chance is one half.
    """
    days = _with_features(daily, ahead)
    split = F.lit(split_date).cast("date")
    alike = ["data_type", "_distance", "_direction"]
    # One row per group of alike days: a few dozen.
    learned = days.where(F.col("_known_on") < split).groupBy(*alike).agg(
        F.count(F.lit(1)).alias("_days"), F.count_if("new_low").alias("_lows"))
    overall = learned.select(F.try_divide(F.sum("_lows"), F.sum("_days"))).scalar()
    lows, known = (F.coalesce(c, F.lit(0)) for c in ("_lows", "_days"))
    chance = (lows + PRIOR_DAYS * F.coalesce(overall, F.lit(0.5))) / (known + PRIOR_DAYS)
    return days.where(F.col("date_parsed") >= split).join(F.broadcast(learned), alike, "left").select(
        *SERIES, "date_parsed", "value", chance.alias("probability"), "new_low")
