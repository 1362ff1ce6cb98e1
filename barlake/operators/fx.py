"""FX views over the clean FX table: correlations, missing days, as-of rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.series import correlation, day_returns


def weekday_number(d) -> Column:
    """Count of Monday-to-Friday dates from 1970-01-05 (a Monday) up to ``d``.

    Consecutive weekdays get consecutive numbers, across weekends too.
    """
    n = F.datediff(d, F.lit("1970-01-05").cast("date"))
    return F.floor(n / 7) * 5 + F.pmod(n, F.lit(7))


def _weekdays(first: Column, last: Column) -> Column:
    """Array of the Monday-to-Friday dates from ``first`` to ``last`` inclusive."""
    days = F.sequence(first, last, F.expr("INTERVAL 1 DAY"))
    return F.filter(days, lambda d: F.dayofweek(d).between(2, 6))


def fx_daily_returns(forex_daily: DataFrame) -> DataFrame:
    """(symbol, date_parsed, ret) from FX daily last values; NULL symbols dropped."""
    rets = day_returns(forex_daily.select("symbol", "date_parsed", "last_value"),
                       "last_value", keys=["symbol"])
    return rets.where(F.col("symbol").isNotNull() & F.col("ret").isNotNull()) \
               .select("symbol", "date_parsed", "ret")


def fx_return_correlation(forex_daily: DataFrame, min_days: int = 30) -> DataFrame:
    """Pearson correlation of daily returns for every two pairs a < b.

    The returns are joined on the date. A date holds at most one row per
    currency pair, so the join emits at most P*(P-1)/2 rows per date for P
    pairs, which is the inherent work of an all-pairs correlation; the rows
    stream into a partial aggregation keyed by the pair.
    """
    rets = fx_daily_returns(forex_daily)
    a = rets.select(F.col("symbol").alias("symbol_a"), "date_parsed", F.col("ret").alias("x"))
    b = rets.select(F.col("symbol").alias("symbol_b"), "date_parsed", F.col("ret").alias("y"))
    pairs = a.join(b, "date_parsed").where(F.col("symbol_a") < F.col("symbol_b"))
    stats = (pairs.groupBy("symbol_a", "symbol_b")
                  .agg(F.count(F.lit(1)).alias("days"), correlation("x", "y").alias("corr")))
    return stats.where(F.col("days") >= min_days)


def fx_missing_days(forex: DataFrame) -> DataFrame:
    """Weekdays between each pair's first and last clean bar without a bar.

    run_length is the number of consecutive missing weekdays in the run
    holding the date (weekends do not break a run).
    """
    dated = forex.where(F.col("date_parsed").isNotNull()).select("symbol", "date_parsed")
    present = dated.distinct()
    spans = dated.groupBy("symbol").agg(F.min("date_parsed").alias("_first"),
                                        F.max("date_parsed").alias("_last"))
    expected = spans.select("symbol", F.explode(_weekdays(F.col("_first"), F.col("_last")))
                            .alias("missing_date"))
    missing = _anti_by_symbol_date(expected, present)
    # Gaps and islands: consecutive missing weekdays share number - row number.
    w = Window.partitionBy("symbol").orderBy("missing_date")
    island = weekday_number(F.col("missing_date")) - F.row_number().over(w)
    runs = missing.withColumn("_island", island)
    return runs.select("symbol", "missing_date",
                       F.count(F.lit(1)).over(Window.partitionBy("symbol", "_island"))
                        .cast("int").alias("run_length"))


def _anti_by_symbol_date(expected: DataFrame, present: DataFrame) -> DataFrame:
    """Expected (symbol, missing_date) rows without a present bar; NULL symbols match."""
    p = present.select(F.col("symbol").alias("_s"), F.col("date_parsed").alias("_d"))
    cond = expected["symbol"].eqNullSafe(p["_s"]) & (expected["missing_date"] == p["_d"])
    return expected.join(p, cond, "left_anti")


def fx_asof_daily_rates(forex: DataFrame) -> DataFrame:
    """A rate for every weekday per pair, carrying the latest earlier rate forward."""
    rows = forex.where(F.col("date_parsed").isNotNull() & F.col("exchange_rate").isNotNull())
    daily = (rows.groupBy("symbol", "date_parsed")
                 .agg(F.max_by("exchange_rate", "local_timestamp").alias("rate")))
    spans = daily.groupBy("symbol").agg(F.min("date_parsed").alias("_first"),
                                        F.max("date_parsed").alias("_last"))
    calendar = spans.select("symbol", F.explode(_weekdays(F.col("_first"), F.col("_last")))
                            .alias("date_parsed"),
                            F.lit(None).cast("double").alias("rate"),
                            F.lit(True).alias("_calendar"))
    known = daily.select("symbol", "date_parsed", "rate", F.lit(False).alias("_calendar"))
    both = known.unionByName(calendar)
    # Known rows sort before calendar rows of the same date, so a date's own
    # rate is the latest one at or before it.
    w = (Window.partitionBy("symbol").orderBy("date_parsed", "_calendar")
               .rowsBetween(Window.unboundedPreceding, 0))
    src = F.last(F.when(~F.col("_calendar"), F.struct("rate", "date_parsed")),
                 ignorenulls=True).over(w)
    carried = both.withColumn("_src", src).where(F.col("_calendar"))
    return carried.select(
        "symbol", F.col("date_parsed").alias("rate_date"), F.col("_src.rate").alias("rate"),
        F.col("_src.date_parsed").alias("source_date"),
        F.datediff("date_parsed", F.col("_src.date_parsed")).cast("int").alias("carried_days"))


def equity_return_in_currency(daily_bars: DataFrame, forex: DataFrame,
                              base_currency: str = "USD") -> DataFrame:
    """Equity returns for investors in other currencies, split into price and rate parts.

    ``daily_bars`` are priced in ``base_currency``. A rate holds until the currency's
    next one, so rates are first spread over the calendar (one row per currency and
    day) and then joined on the date. Returns count from the first day with a rate.
    """
    closes = daily_bars.where(F.col("close") > 0).select("symbol", "date_parsed", "close")
    currency = F.substr("symbol", F.lit(len(base_currency) + 2))
    rates = (forex.where(F.col("local_timestamp").isNotNull() & (F.col("exchange_rate") > 0)
                         & F.startswith("symbol", F.lit(f"{base_currency}/")))
             .select(currency.alias("currency"), "date_parsed", "local_timestamp", "exchange_rate")
             .where((F.col("currency") != "") & ~F.contains("currency", F.lit("/")))
             .groupBy("currency", "date_parsed")
             .agg(F.max_by("exchange_rate", "local_timestamp").alias("rate")))
    last_day = closes.select(F.max("date_parsed")).scalar()
    following = F.lead("date_parsed").over(Window.partitionBy("currency").orderBy("date_parsed"))
    until = F.coalesce(F.date_sub(following, 1), F.greatest("date_parsed", last_day))
    daily_rates = rates.withColumn("_until", until).select(
        "currency", "rate", F.explode(F.sequence("date_parsed", "_until")).alias("date_parsed"))
    first = Window.partitionBy("symbol", "currency").orderBy("date_parsed")
    rows = closes.join(daily_rates, "date_parsed").withColumn("value", F.col("close") * F.col("rate"))
    growth = [(F.col(c) / F.first(c).over(first) - 1).alias(name) for c, name in (
        ("close", "price_return"), ("rate", "fx_return"), ("value", "total_return"))]
    return rows.select("symbol", "date_parsed", "currency", "close", "rate", "value", *growth)


def fx_cross_rate_check(daily: DataFrame) -> DataFrame:
    """The gap between each pair's rate and the rate implied through a third currency.

    ``daily`` is the daily FX series; a pair's rate is its last value of the day,
    if above 0. A missing rate between two currencies is the inverse of the
    opposite pair's. A day holds at most one row per pair, which bounds the joins.
    """
    parts = F.split("symbol", "/")
    base, quote = parts[0], F.get(parts, F.lit(1))
    pairs = (daily.where((F.col("last_value") > 0) & (F.size(parts) == 2))
             .select("date_parsed", "symbol", base.alias("a"), quote.alias("b"),
                     F.col("last_value").alias("rate"))
             .where((F.col("a") != "") & (F.col("b") != "") & (F.col("a") != F.col("b"))))
    both = pairs.select("date_parsed", "a", "b", "rate", F.lit(1).alias("direct")).unionByName(
        pairs.select("date_parsed", F.col("b").alias("a"), F.col("a").alias("b"),
                     (1 / F.col("rate")).alias("rate"), F.lit(0).alias("direct")))
    rates = both.groupBy("date_parsed", "a", "b").agg(F.max_by("rate", "direct").alias("rate"))
    first = rates.select("date_parsed", "a", F.col("b").alias("via"), F.col("rate").alias("_in"))
    second = rates.select("date_parsed", F.col("a").alias("via"), "b", F.col("rate").alias("_out"))
    implied = F.col("_in") * F.col("_out")
    return (pairs.join(first, ["date_parsed", "a"]).join(second, ["date_parsed", "via", "b"])
            .select("date_parsed", "symbol", "via", "rate", implied.alias("implied_rate"),
                    (F.try_divide("rate", implied) - 1).alias("gap")))


def best_conversion_routes(rates: DataFrame, max_steps: int = 3) -> DataFrame:
    """The best rate between any two currencies per day, by way of others if that pays.

    ``rates`` holds a rate per pair and day (see :func:`fx_asof_daily_rates`). Where a
    day has no rate of a pair, the inverse of the opposite pair's is used. A route meets
    no currency twice. All conversions of a day travel with its routes, so that longer
    routes need no further shuffle. Ties go to fewer steps, then by the route's text.
    """
    if max_steps < 1:
        raise ValueError("max_steps must be at least 1")
    parts = F.split("symbol", "/", -1)
    pairs = rates.where((F.col("rate") > 0) & (F.size(parts) == 2)).select(
        "rate_date", F.get(parts, F.lit(0)).alias("a"), F.get(parts, F.lit(1)).alias("b"), "rate").where(
        (F.col("a") != "") & (F.col("b") != "") & (F.col("a") != F.col("b")))
    both = pairs.withColumn("direct", F.lit(1)).unionByName(pairs.select(
        "rate_date", F.col("b").alias("a"), F.col("a").alias("b"), (1 / F.col("rate")).alias("rate"),
        F.lit(0).alias("direct")))
    steps = both.groupBy("rate_date", "a", "b").agg(F.max_by("rate", "direct").alias("rate"))
    # At most one conversion per ordered pair of currencies.
    days = steps.groupBy("rate_date").agg(F.collect_list(F.struct("a", "b", "rate")).alias("steps"))

    def longer(route: Column) -> Column:
        """The route itself, and all that go one step further."""
        end = F.element_at(route["path"], -1)
        onward = F.filter("steps", lambda s: (s["a"] == end) & ~F.array_contains(route["path"], s["b"]))
        further = F.transform(onward, lambda s: F.struct(
            F.concat(route["path"], F.array(s["b"])).alias("path"), (route["rate"] * s["rate"]).alias("rate")))
        return F.concat(F.array(route), further)

    routes = days.select("rate_date", "steps", F.explode("steps").alias("s")).select(
        "rate_date", "steps", F.struct(F.array("s.a", "s.b").alias("path"), F.col("s.rate").alias("rate")).alias("route"))
    for length in range(2, max_steps + 1):
        grows = F.size("route.path") == length
        routes = routes.select("rate_date", "steps", F.explode(
            F.when(grows, longer(F.col("route"))).otherwise(F.array("route"))).alias("route"))
    order = F.struct((-F.col("route.rate")).alias("rate"), (F.size("route.path") - 1).alias("steps"),
                     F.array_join("route.path", ">").alias("route"))
    direct = F.max(F.when(F.size("route.path") == 2, F.col("route.rate")))
    return (routes.groupBy("rate_date", F.col("route.path")[0].alias("from_currency"),
                           F.element_at("route.path", -1).alias("to_currency"))
            .agg(F.min(order).alias("best"), direct.alias("direct_rate"))
            .select("rate_date", "from_currency", "to_currency", (-F.col("best.rate")).alias("rate"), "best.route",
                    "best.steps", "direct_rate", (-F.col("best.rate") / F.col("direct_rate") - 1).alias("gain")))
