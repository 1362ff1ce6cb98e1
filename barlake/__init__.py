"""barlake: price-bar analytics on Spark.

Equity and FX price bars arrive as saved quote-feed responses and landed CSV
files. barlake flattens them, normalises them into an append-only Parquet
history, builds deduplicated clean tables per asset class, and computes
reports, chart series and data-quality views over them. Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so that
Catalyst pushes filters, prunes columns and plans partial aggregation.
"""

__version__ = "0.1.0"
