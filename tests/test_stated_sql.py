"""Each query with stated SQL returns exactly what the SQL states."""

import duckdb
import pytest

from barlake import jobs, stated_sql
from frames import assert_close, diff

TABLES = ("watchlist", "payloads", "landed_bars", "bars_history")


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{small_dir}/{t}.parquet'")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(stated_sql.STATEMENTS))
def test_query_matches_stated_sql(spark, small_dir, duck, name):
    got = getattr(jobs, name)(spark, small_dir).toPandas()
    want = duck.sql(stated_sql.STATEMENTS[name]).df()
    assert list(want.columns) == list(got.columns)
    if name == "trend_slope":
        assert_close(got, want, ["data_type", "symbol", "points"], ["slope_per_day", "intercept", "r2"])
        return
    only_spark, only_sql = diff(got, want, list(got.columns))
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
