"""Physical plans: built-in expressions only, pruning, pushdown and shuffle counts."""

import datetime as dt

import pytest

from barlake import jobs
from barlake.operators import clean, normalize
from barlake.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")
READ_ONLY_JOBS = [
    "avg_close_by_symbol", "avg_fx_by_symbol", "request_manifest", "payload_flatten",
    "payload_rejects", "refusal_rate_daily", "symbol_fetch_outcomes", "bar_time_parse", "landing_quality_report",
    "duplicate_delivery_report", "bar_revisions", "late_bar_report", "symbol_spelling_report",
    "watchlist_coverage", "stale_symbols", "history_load_report", "daily_series",
    "period_series", "currency_movement", "stock_performance", "trend_moving_average",
    "historical_low", "new_lows_daily", "latest_quote", "return_volatility", "max_drawdown",
    "yearly_high_low", "trend_slope", "bars_in_range", "daily_bars_equity", "vwap_daily",
    "top_movers_daily", "volume_spikes", "intraday_volume_profile", "performance_vs_index",
    "intraday_gap_report", "fx_return_correlation", "fx_missing_days", "fx_asof_daily_rates",
    "approx_close_quantiles", "approx_distinct_bars", "approx_top_symbols",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_plan(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_clean_build_has_one_shuffle_and_pushes_the_class_filter(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = clean.stocks_clean(tables.bars_history(spark, small_dir))
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(data_type), EqualTo(data_type,equity)]" in plan
    assert "ingestion_time" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_normalise_is_narrow(spark, small_dir):
    df = normalize.normalize_bars(tables.landed_bars(spark, small_dir), dt.datetime(2026, 1, 1))
    assert "Exchange" not in _plan(df)


def test_report_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.late_bar_report(spark, small_dir))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "open" not in schema and "file_path" not in schema
