"""Ready-to-run jobs over a folder holding the bar tables.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds
``watchlist``, ``payloads``, ``landed_bars`` and ``bars_history`` as Parquet
(``<name>.parquet``), and returns its result as a DataFrame. Jobs that write
(landing, snapshot, history, clean tables) work in a fresh folder under
``spark.checkpoint.dir`` and return what they read back from storage.

The session zone is pinned to UTC: bar times carry no zone and are read as
UTC wall-clock times.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import (approx, averages, charts, clean, equity, forecast, fx, lag, normalize, outages,
                               payloads, quality, series, versions)
from barlake.plans import backfill, corrections, dashboard, fetching, publish, refresh, replay
from barlake.session import prepare_session, run_folder
from barlake.sources import clean_tables, history, landing, tables

# Parameters of the jobs that need them. Dates are inclusive bar dates.
RUN_TIME = _dt.datetime(2026, 1, 1, 8, 0, 0)
CHART_SYMBOLS = ("QVX", "ZQ", "CNY/NOK", "JPY/CAD")
CHART_FIRST_DATE, CHART_LAST_DATE = "2024-01-01", "2024-12-31"
BACKFILL_FIRST_DATE, BACKFILL_LAST_DATE = "2024-01-01", "2024-06-30"
INDEX_SYMBOL = "QVX"
BAD_LOADS_FROM, BAD_LOADS_TO = "2024-01-01", "2024-07-01"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_table(prepare_session(spark), data_dir, name)


def _stocks(spark, data_dir) -> DataFrame:
    return clean.stocks_clean(_read(spark, data_dir, "bars_history"))


def _forex(spark, data_dir) -> DataFrame:
    return clean.forex_clean(_read(spark, data_dir, "bars_history"))


def _series(spark, data_dir) -> DataFrame:
    return series.value_series(_stocks(spark, data_dir), _forex(spark, data_dir))


def _normalized_landed(spark, data_dir) -> DataFrame:
    return normalize.normalize_bars(_read(spark, data_dir, "landed_bars"), RUN_TIME)


# Core: normalise, history, clean tables, averages -------------------------

def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History after appending the normalised landed bars to ``bars_history``."""
    work = run_folder(spark, "append-history")
    path = f"{work}/history"
    history.append_history(_read(spark, data_dir, "bars_history"), path)
    history.append_history(_normalized_landed(spark, data_dir), path)
    return history.read_history(spark, path)


def build_stocks_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean equity table from ``bars_history`` and read it back."""
    path = f"{run_folder(spark, 'stocks-clean')}/stocks_clean"
    clean_tables.replace_clean(_stocks(spark, data_dir), path)
    return clean_tables.read_clean(spark, path, "stocks")


def build_forex_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean FX table from ``bars_history`` and read it back."""
    path = f"{run_folder(spark, 'forex-clean')}/forex_clean"
    clean_tables.replace_clean(_forex(spark, data_dir), path)
    return clean_tables.read_clean(spark, path, "forex")


def avg_close_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average close per equity symbol over the clean equity table (flagship)."""
    return averages.avg_close_by_symbol(_stocks(spark, data_dir))


def avg_fx_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average exchange rate per pair over the clean FX table."""
    return averages.avg_fx_by_symbol(_forex(spark, data_dir))


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History without exact repeats, rewritten in its partition layout."""
    work = run_folder(spark, "compact")
    path = f"{work}/history"
    history.append_history(_read(spark, data_dir, "bars_history"), path)
    refresh.compact_history(spark, path)
    return history.read_history(spark, path)


def backfill_clean_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean equity table after rebuilding a date range from history."""
    work = run_folder(spark, "backfill")
    hist, table = f"{work}/history", f"{work}/stocks_clean"
    history.append_history(_read(spark, data_dir, "bars_history"), hist)
    clean_tables.replace_clean(clean.stocks_clean(history.read_history(spark, hist)), table)
    backfill.backfill_stocks(spark, hist, table, BACKFILL_FIRST_DATE, BACKFILL_LAST_DATE)
    return clean_tables.read_clean(spark, table, "stocks")


def batch_replay_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean equity table after replaying every landed batch in arrival order."""
    work = run_folder(spark, "replay")
    hist, table = f"{work}/history", f"{work}/stocks_clean"
    history.append_history(_read(spark, data_dir, "bars_history"), hist)
    clean_tables.replace_clean(clean.stocks_clean(history.read_history(spark, hist)), table)
    replay.replay_batches(spark, _read(spark, data_dir, "landed_bars").drop("file_path"),
                          hist, table, f"{work}/progress", RUN_TIME)
    return clean_tables.read_clean(spark, table, "stocks")


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole scheduled batch, ending in both per-symbol averages."""
    work = run_folder(spark, "refresh")
    hist = f"{work}/history"
    history.append_history(_read(spark, data_dir, "bars_history"), hist)
    result = refresh.full_refresh(
        spark, _read(spark, data_dir, "payloads"), _read(spark, data_dir, "watchlist"),
        landing_root=f"{work}/landing", snapshot_path=f"{work}/snapshot", history_path=hist,
        stocks_path=f"{work}/stocks_clean", forex_path=f"{work}/forex_clean",
        rejects_path=f"{work}/rejects", run_time=RUN_TIME)
    return result.averages


# Payloads -----------------------------------------------------------------

def request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.request_manifest(_read(spark, data_dir, "watchlist"))


def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.payload_flatten(_read(spark, data_dir, "payloads"))


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.payload_rejects(_read(spark, data_dir, "payloads"))


def refusal_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.refusal_rate_daily(_read(spark, data_dir, "payloads"))


def symbol_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved fetches per watched (function, symbol) by outcome."""
    return payloads.symbol_fetch_outcomes(_read(spark, data_dir, "payloads"),
                                          _read(spark, data_dir, "watchlist"))


def fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order and day of the next fetch of every watched request."""
    return fetching.fetch_plan(_read(spark, data_dir, "watchlist"), _read(spark, data_dir, "payloads"),
                               f"{run_folder(spark, 'fetch-plan')}/requests")


def _ingest(spark, data_dir, parse) -> DataFrame:
    work = run_folder(spark, "ingest")
    parsed = parse(_read(spark, data_dir, "payloads"), _read(spark, data_dir, "watchlist"))
    refresh.ingest_and_land(parsed, f"{work}/landing", f"{work}/rejects")
    return landing.scan_landing(spark, f"{work}/landing")


def ingest_equity_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten watched intraday equity responses, land them, return the landed rows."""
    return _ingest(spark, data_dir, payloads.equity_payloads)


def ingest_forex_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten watched daily FX responses, land them, return the landed rows."""
    return _ingest(spark, data_dir, payloads.forex_payloads)


def landing_file_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both feeds and list (folder, batch, rows) of what was written."""
    work = run_folder(spark, "layout")
    p, w = _read(spark, data_dir, "payloads"), _read(spark, data_dir, "watchlist")
    rows = payloads.ingest_rows(payloads.equity_payloads(p, w)).unionByName(
        payloads.ingest_rows(payloads.forex_payloads(p, w)))
    landing.land_bars(rows, f"{work}/landing")
    return refresh.landing_layout(spark, f"{work}/landing")


# Quality ------------------------------------------------------------------

def bar_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bar_time_parse(_read(spark, data_dir, "landed_bars"))


def landing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.landing_quality_report(_read(spark, data_dir, "landed_bars"))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_delivery_report(_read(spark, data_dir, "landed_bars"))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bar_revisions(_read(spark, data_dir, "landed_bars"))


def late_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_bar_report(_read(spark, data_dir, "landed_bars"))


def ohlc_sanity_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split normalised landed bars; write both sides; return the quarantine."""
    work = run_folder(spark, "sanity")
    passing, quarantine = quality.ohlc_sanity_split(_read(spark, data_dir, "landed_bars"),
                                                    RUN_TIME)
    passing.write.mode("overwrite").parquet(f"{work}/snapshot")
    quarantine.write.mode("overwrite").parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine")


def symbol_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.symbol_spelling_report(_read(spark, data_dir, "landed_bars"),
                                          _read(spark, data_dir, "bars_history"),
                                          _read(spark, data_dir, "watchlist"))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.watchlist_coverage(_read(spark, data_dir, "watchlist"),
                                      _stocks(spark, data_dir), _forex(spark, data_dir))


def stale_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stale_symbols(_stocks(spark, data_dir), _forex(spark, data_dir))


def history_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.history_load_report(_read(spark, data_dir, "bars_history"))


def ingest_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ingest_delay_report(_read(spark, data_dir, "landed_bars"),
                                       _read(spark, data_dir, "bars_history"))


def feed_lag_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily summaries of arrivals, and answer the latest ranges from them."""
    path = f"{run_folder(spark, 'lags')}/daily_lags"
    lag.daily_lags(_read(spark, data_dir, "landed_bars")).write.parquet(path)
    summaries = spark.read.parquet(path)
    return lag.lag_in_ranges(summaries, lag.latest_ranges(summaries))


def feed_outage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List outages, and store the bars to fetch again because they arrived during one."""
    work = run_folder(spark, "outages")
    outages.feed_outages(_read(spark, data_dir, "payloads")).write.parquet(f"{work}/outages")
    found = spark.read.parquet(f"{work}/outages")
    outages.doubtful_bars(_read(spark, data_dir, "bars_history"), found).write.parquet(f"{work}/fetch_again")
    return outages.outage_report(found, spark.read.parquet(f"{work}/fetch_again"))


def landing_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare landed bars with history; store those to load again; return the counts."""
    work = run_folder(spark, "reconciliation")
    versions.compare_landed(_normalized_landed(spark, data_dir), _read(spark, data_dir, "bars_history")
                            ).write.parquet(f"{work}/compared")
    compared = spark.read.parquet(f"{work}/compared")
    versions.bars_to_reload(compared).write.parquet(f"{work}/reload")
    return versions.reconciliation(compared)


def bar_version_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the versions of all bars and read them back."""
    path = f"{run_folder(spark, 'versions')}/bar_versions"
    versions.bar_versions(_read(spark, data_dir, "bars_history")).write.parquet(path)
    return spark.read.parquet(path)


def publish_clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both clean tables by month under their names; list what they hold."""
    _read(spark, data_dir, "bars_history").createOrReplaceTempView("bars_history")
    names = ("stocks_clean", "forex_clean")
    publish.publish_clean_tables(spark, "bars_history", *names, run_folder(spark, "published"))
    return publish.published_periods(spark, *names)


def _start_history(spark, data_dir, work) -> tuple[str, str, str]:
    """Publish ``bars_history`` and its clean tables under names of this run."""
    names = tuple(f"{name}_{uuid.uuid4().hex}" for name in ("history", "stocks", "forex"))
    corrections.start_history(spark, _read(spark, data_dir, "bars_history"), *names, f"{work}/tables")
    return names


def withdraw_history_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars after taking the loads of half a year out of history."""
    work = run_folder(spark, "withdraw")
    hist, stocks, forex = _start_history(spark, data_dir, work)
    corrections.withdraw_loads(spark, hist, f"withdrawn_{hist}", stocks, forex, f"{work}/tables",
                               BAD_LOADS_FROM, BAD_LOADS_TO)
    return corrections.published_bars(spark, stocks, forex)


def repair_symbol_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars after repairing the misspelled watched symbols in history."""
    work = run_folder(spark, "repair")
    hist, stocks, forex = _start_history(spark, data_dir, work)
    corrections.repair_symbols(spark, hist, f"repairs_{hist}", stocks, forex, f"{work}/tables",
                               _read(spark, data_dir, "watchlist"))
    return corrections.published_bars(spark, stocks, forex)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed rows and show each symbol's latest value, changes and low."""
    work = run_folder(spark, "dashboard")
    history.append_history(_read(spark, data_dir, "bars_history"), f"{work}/history")
    dashboard.refresh_dashboard(spark, _read(spark, data_dir, "landed_bars"), f"{work}/history", f"{work}/stocks",
                                f"{work}/forex", f"{work}/tables", run_time=RUN_TIME)
    return spark.table("symbol_overview")


# Chart series -------------------------------------------------------------

def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_series(_series(spark, data_dir))


def period_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.period_series(_series(spark, data_dir), "week")


def currency_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.currency_movement(series.value_series(None, _forex(spark, data_dir)))


def stock_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.stock_performance(series.value_series(_stocks(spark, data_dir), None))


def trend_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.trend_moving_average(_series(spark, data_dir), 7)


def historical_low(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.historical_low(_series(spark, data_dir))


def new_lows_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.new_lows_daily(series.historical_low(_series(spark, data_dir)))


def latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.latest_quote(_series(spark, data_dir))


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.return_volatility(series.daily_series(_series(spark, data_dir)))


def year_percentile_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.year_percentile_daily(series.daily_series(_series(spark, data_dir)))


def new_low_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a new low within 20 days, for every day from 2024 on."""
    return forecast.new_low_forecast(series.daily_series(_series(spark, data_dir)))


def wait_for_low_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether waiting for a low would have paid, per symbol."""
    return series.wait_for_low_backtest(year_percentile_daily(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.max_drawdown(_series(spark, data_dir))


def yearly_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.yearly_high_low(_series(spark, data_dir))


def trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.trend_slope(_series(spark, data_dir))


def bars_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.bars_in_range(_stocks(spark, data_dir), _forex(spark, data_dir),
                                CHART_SYMBOLS, CHART_FIRST_DATE, CHART_LAST_DATE)


def trend_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long trends of every symbol."""
    return charts.trend_turning_points(series.daily_series(_series(spark, data_dir)))


def similar_past_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past charts closest to each symbol's latest one, and what came next."""
    return charts.similar_past_charts(series.daily_series(_series(spark, data_dir)))


# Equity views ---------------------------------------------------------------

def daily_bars_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.daily_bars_equity(_stocks(spark, data_dir))


def vwap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.vwap_daily(_stocks(spark, data_dir))


def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.top_movers_daily(equity.daily_bars_equity(_stocks(spark, data_dir)), 5)


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.volume_spikes(_stocks(spark, data_dir), 20, 3.0)


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.intraday_volume_profile(_stocks(spark, data_dir))


def intraday_return_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.intraday_return_heatmap(_stocks(spark, data_dir))


def performance_vs_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.performance_vs_index(equity.daily_bars_equity(_stocks(spark, data_dir)),
                                       CHART_FIRST_DATE, CHART_LAST_DATE, INDEX_SYMBOL)


def rolling_beta_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-day beta of every equity against the index fund."""
    return equity.rolling_beta_to_index(equity.daily_bars_equity(_stocks(spark, data_dir)),
                                        INDEX_SYMBOL)


def intraday_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return equity.intraday_gap_report(_stocks(spark, data_dir))


def equal_volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every equity in bars of about equal traded volume."""
    return equity.equal_volume_bars(_stocks(spark, data_dir))


# FX views -------------------------------------------------------------------

def _forex_daily(spark, data_dir) -> DataFrame:
    return series.daily_series(series.value_series(None, _forex(spark, data_dir)))


def fx_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.fx_return_correlation(_forex_daily(spark, data_dir), 30)


def fx_cross_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between FX rates and the rates implied through a third currency."""
    return fx.fx_cross_rate_check(_forex_daily(spark, data_dir))


def fx_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.fx_missing_days(_forex(spark, data_dir))


def fx_asof_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.fx_asof_daily_rates(_forex(spark, data_dir))


def equity_return_in_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equity returns as seen from every currency with a dollar rate."""
    return fx.equity_return_in_currency(equity.daily_bars_equity(_stocks(spark, data_dir)),
                                        _forex(spark, data_dir))


def best_conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best rates between all currencies, in up to three steps."""
    return fx.best_conversion_routes(fx.fx_asof_daily_rates(_forex(spark, data_dir)))


# Approximate summaries --------------------------------------------------------

def approx_close_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_close_quantiles(_stocks(spark, data_dir))


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_bars(_read(spark, data_dir, "landed_bars"))


def approx_top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_symbols(_read(spark, data_dir, "landed_bars"), 10)
