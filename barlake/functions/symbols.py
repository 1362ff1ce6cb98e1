"""Symbol and feed-request helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.parsing import _col


def canonical_symbol(symbol) -> Column:
    """Trimmed, upper-cased, with ``_`` written as ``/`` (``eur_usd `` -> ``EUR/USD``)."""
    return F.translate(F.upper(F.regexp_replace(_col(symbol), r"^\s+|\s+$", "")), "_", "/")


def is_fx_function(function) -> Column:
    """The feed function starts with ``FX_`` (case matters); NULL gives false."""
    return F.coalesce(_col(function).startswith("FX_"), F.lit(False))


def split_pair(symbol) -> tuple[Column, Column]:
    """Base and quote currency of ``BASE/QUOTE``; both NULL unless exactly two parts."""
    parts = F.split(_col(symbol), "/", -1)
    ok = F.size(parts) == 2
    return (F.when(ok, F.try_element_at(parts, F.lit(1))),
            F.when(ok, F.try_element_at(parts, F.lit(2))))


def series_key(function, interval) -> Column:
    """Name of the series object a response carries for a request.

    ``Time Series``, then `` FX`` for FX functions, then `` (<interval>)``,
    or `` (Daily)`` when the interval is NULL or empty.
    """
    fx = is_fx_function(function)
    iv = F.coalesce(F.nullif(_col(interval), F.lit("")), F.lit("Daily"))
    return F.concat(F.lit("Time Series"), F.when(fx, F.lit(" FX")).otherwise(F.lit("")),
                    F.lit(" ("), iv, F.lit(")"))


def landing_folder(symbol) -> Column:
    """Landing folder of a symbol: ``/`` written ``_``; ``unknown`` for NULL."""
    return F.coalesce(F.translate(_col(symbol), "/", "_"), F.lit("unknown"))


def batch_key(ts) -> Column:
    """Landing batch of a fetch time: its UTC minute, ``yyyy-MM-dd-HH-mm``."""
    return F.date_format(_col(ts), "yyyy-MM-dd-HH-mm")
