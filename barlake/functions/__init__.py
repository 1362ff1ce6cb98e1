"""Column expressions: parsing, classification and feed-key helpers.

Each function takes and returns :class:`pyspark.sql.Column` objects, so that
callers stay inside whole-stage code generation.
"""
