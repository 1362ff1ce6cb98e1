"""DuckDB SQL stating what some queries return, keyed by query name.

Each statement reads the bar tables as views named after them and uses the
queries' default parameters. Tests run it next to the Spark job and compare.
"""

from __future__ import annotations

from barlake.operators import clean_sql, equity_sql, fx_sql, quality_sql, series_sql, versions_sql

STATEMENTS = {
    "build_stocks_clean": clean_sql.BUILD_STOCKS_CLEAN,
    "build_forex_clean": clean_sql.BUILD_FOREX_CLEAN,
    "avg_close_by_symbol": clean_sql.AVG_CLOSE_BY_SYMBOL,
    "avg_fx_by_symbol": clean_sql.AVG_FX_BY_SYMBOL,
    "compact_history": clean_sql.COMPACT_HISTORY,
    "history_load_report": clean_sql.HISTORY_LOAD_REPORT,
    "daily_series": series_sql.DAILY_SERIES,
    "period_series": series_sql.PERIOD_SERIES,
    "currency_movement": series_sql.CURRENCY_MOVEMENT,
    "stock_performance": series_sql.STOCK_PERFORMANCE,
    "trend_moving_average": series_sql.TREND_MOVING_AVERAGE,
    "historical_low": series_sql.HISTORICAL_LOW,
    "new_lows_daily": series_sql.NEW_LOWS_DAILY,
    "latest_quote": series_sql.LATEST_QUOTE,
    "return_volatility": series_sql.RETURN_VOLATILITY,
    "yearly_high_low": series_sql.YEARLY_HIGH_LOW,
    "max_drawdown": series_sql.MAX_DRAWDOWN,
    "trend_slope": series_sql.TREND_SLOPE,
    "daily_bars_equity": equity_sql.DAILY_BARS_EQUITY,
    "vwap_daily": equity_sql.VWAP_DAILY,
    "intraday_volume_profile": equity_sql.INTRADAY_VOLUME_PROFILE,
    "volume_spikes": equity_sql.VOLUME_SPIKES,
    "top_movers_daily": equity_sql.TOP_MOVERS_DAILY,
    "bar_time_parse": quality_sql.BAR_TIME_PARSE,
    "landing_quality_report": quality_sql.LANDING_QUALITY_REPORT,
    "duplicate_delivery_report": quality_sql.DUPLICATE_DELIVERY_REPORT,
    "late_bar_report": quality_sql.LATE_BAR_REPORT,
    "ohlc_sanity_quarantine": quality_sql.OHLC_SANITY_QUARANTINE,
    "symbol_spelling_report": quality_sql.SYMBOL_SPELLING_REPORT,
    "stale_symbols": quality_sql.STALE_SYMBOLS,
    "watchlist_coverage": quality_sql.WATCHLIST_COVERAGE,
    "request_manifest": quality_sql.REQUEST_MANIFEST,
    "approx_top_symbols": quality_sql.APPROX_TOP_SYMBOLS,
    "fx_asof_daily_rates": fx_sql.FX_ASOF_DAILY_RATES,
    "fx_missing_days": fx_sql.FX_MISSING_DAYS,
    "equity_return_in_currency": fx_sql.EQUITY_RETURN_IN_CURRENCY,
    "intraday_return_heatmap": equity_sql.INTRADAY_RETURN_HEATMAP,
    "year_percentile_daily": series_sql.YEAR_PERCENTILE_DAILY,
    "bar_version_table": versions_sql.BAR_VERSION_TABLE,
    "landing_history_reconciliation": versions_sql.LANDING_HISTORY_RECONCILIATION,
    "ingest_delay_report": versions_sql.INGEST_DELAY_REPORT,
}
