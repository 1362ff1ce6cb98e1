"""Parsing of delivered text: prices, volumes, bar times and asset classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bar-time forms. Equities use one form; FX rows try each form in turn and take
# the first that fits: the landing file-name stamp, a bare date, then the
# equity form.
EQUITY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
FOREX_TIME_FORMATS = ("yyyy-MM-dd-HH-mm", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")

# Shapes that each form must have: two-digit fields, nothing around them.
_SHAPES = {
    "yyyy-MM-dd HH:mm:ss": r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
    "yyyy-MM-dd-HH-mm": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}$",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}

# Plain decimal or integer text, optionally surrounded by white space. The
# string-to-number cast itself ignores surrounding white space.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$"
_INTEGER_PART = r"^\s*([+-]?[0-9]+)([.][0-9]*)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(c) -> Column:
    """Decimal text to double; anything that is not a plain decimal gives NULL.

    Surrounding white space is ignored; exponents, ``NaN``, ``Infinity`` and
    type suffixes (``1d``) are not decimals and give NULL.
    """
    text = _col(c)
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def parse_volume(c) -> Column:
    """Integer text to bigint; a trailing ``.`` and digits are dropped first.

    ``1234.0`` gives 1234, as a non-ANSI cast of a float-formatted count did;
    junk such as ``1e3x`` gives NULL.
    """
    digits = F.regexp_extract(_col(c), _INTEGER_PART, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def parse_time(c, fmt: str) -> Column:
    """Strict parse of one bar-time form; NULL unless the text fits exactly.

    Two-digit fields and a real calendar time are required; the result is a
    UTC timestamp (the session zone must be UTC).
    """
    text = _col(c)
    return F.when(text.rlike(_SHAPES[fmt]), F.try_to_timestamp(text, F.lit(fmt)))


def equity_time(c) -> Column:
    """Bar time of an equity row."""
    return parse_time(c, EQUITY_TIME_FORMAT)


def forex_time(c, formats: tuple[str, ...] = FOREX_TIME_FORMATS) -> Column:
    """Bar time of an FX row: the first of ``formats`` that fits."""
    return F.coalesce(*[parse_time(c, f) for f in formats])


def bar_time(data_type, c) -> Column:
    """Bar time by asset class: equity form for ``equity``, FX forms for ``forex``."""
    dt = _col(data_type)
    return (F.when(dt == F.lit("equity"), equity_time(c))
            .when(dt == F.lit("forex"), forex_time(c)))


def asset_class(symbol) -> Column:
    """``forex`` if the symbol contains a slash, else ``equity`` (NULL too)."""
    return F.when(_col(symbol).contains("/"), F.lit("forex")).otherwise(F.lit("equity"))
