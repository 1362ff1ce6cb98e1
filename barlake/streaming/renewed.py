"""Small tables that every micro-batch of a stream renews as a whole.

Each micro-batch writes its version into a folder of its own, from the version before
it. So a batch that is tried again starts from the same version and replaces what it
had written, and a reader always finds a complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.sources.paths import folder_names, path_exists, remove_own_folder


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions, oldest first."""
    found = (int(n.removeprefix("version=")) for n in folder_names(spark, root) if n.startswith("version="))
    return sorted(v for v in found if path_exists(spark, f"{root}/version={v}/_SUCCESS"))


def renewed(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest version, or the newest ``before`` that micro-batch; empty if there is none."""
    versions = [v for v in _versions(spark, root) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/version={versions[-1]}")


class Renewal:
    """Writes versions below ``root``, and drops its own that no batch can need again."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root, self._own = spark, root, []

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self._root}/version={batch_id}")
        self._own = [v for v in self._own if v != batch_id] + [batch_id]
        for old in self._own[:-3]:
            remove_own_folder(self._spark, f"{self._root}/version={old}")
        self._own = self._own[-3:]
