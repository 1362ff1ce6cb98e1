"""Exact means, however small the values and however they are partitioned."""

from fractions import Fraction

from barlake.operators import averages, series


def test_means_keep_all_digits(spark):
    values = {"tiny": [0.0001, 0.0001, 0.0], "mixed": [1e15, 0.1, 0.2], "none": [None, None], "one": [3.3, None]}
    rows = spark.createDataFrame([(s, v) for s, vs in values.items() for v in vs], "symbol string, close double")
    found = {r.symbol: r.avg_close for r in averages.avg_close_by_symbol(rows.repartition(5)).collect()}
    for symbol, given in values.items():
        known = [Fraction(str(v)) for v in given if v is not None]
        expected = float(sum(known) / len(known)) if known else None
        assert found[symbol] == expected, symbol


def test_trend_lines_do_not_depend_on_partitions(spark):
    rows = spark.range(3000).selectExpr(
        "'equity' data_type", "'QVX' symbol", "timestamp_seconds(1640995200 + id * 40000 + id % 7) ts",
        "200 + 0.01 * id + sin(id) value")
    lines = [series.trend_slope(rows.repartition(n)).first() for n in (1, 3, 8)]
    for column in ("slope_per_day", "intercept", "r2"):
        assert len({f"{line[column]:.12e}" for line in lines}) == 1, column
