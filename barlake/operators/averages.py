"""Per-symbol average reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wide enough for prices below 10^20 and sums of very many of them, with
# 18 fractional digits: far more than a price is quoted with.
EXACT_SUM_TYPE = "decimal(38,18)"


def exact_mean(c: str) -> Column:
    """Mean of the non-NULL values, summed exactly as a decimal.

    A double ``avg`` depends on the order of additions, so it changes in its
    last digits with partitioning. A decimal sum is associative, so the
    result is the same under any plan. NULL when there is no value. Where a
    value or the sum is too large for the decimal, the mean is the double one.
    """
    exact = F.col(c).try_cast(EXACT_SUM_TYPE)
    fits = F.count_if(F.col(c).isNotNull() & exact.isNull()) == 0
    # A decimal quotient would keep too few digits of a very small mean.
    mean = F.try_divide(F.try_sum(exact).cast("double"), F.count(c))
    return F.coalesce(F.when(fits, mean), F.avg(c))


def avg_close_by_symbol(stocks: DataFrame) -> DataFrame:
    """``(symbol, avg_close)`` over a clean equity table; a NULL symbol is a row."""
    return stocks.groupBy("symbol").agg(exact_mean("close").alias("avg_close"))


def avg_fx_by_symbol(forex: DataFrame) -> DataFrame:
    """``(symbol, avg_fx)`` over a clean FX table (the mean of the bars' lows)."""
    return forex.groupBy("symbol").agg(exact_mean("exchange_rate").alias("avg_fx"))
