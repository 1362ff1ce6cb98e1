"""Feed responses saved as files, one response body per file.

What was asked and when stands in a folder name of the file's path,
``request=function=FX_DAILY&symbol=EUR%2FUSD&fetched_at=1700000000000000``, the
part after ``request=`` being percent-encoded once more as partition values are. A field
that is left out is NULL. Folders above and below may have any names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.sources.layout import write_tasks
from barlake.sources.paths import qualified

FIELDS = ["function", "symbol", "interval", "fetched_at"]


def save_responses(payloads: DataFrame, root: str) -> None:
    """Write each response that has a body to its own file below ``root``.

    All tasks share the work, and each puts its files into a folder of its own, so that
    finishing the write moves a folder per task rather than one per response.
    """
    text = payloads.where(F.col("body").isNotNull()).withColumn(
        "fetched_at", F.unix_micros("fetched_at").cast("string")).repartition(write_tasks(payloads))
    request = F.concat_ws("&", *[F.concat(F.lit(f"{f}="), F.url_encode(f)) for f in FIELDS])
    (text.select("body", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("response"),
                 request.alias("request"))
         .write.mode("append").partitionBy("task", "response", "request").text(root))


def scan_responses(spark: SparkSession, root: str) -> DataFrame:
    """All response files at any depth below ``root``, in the layout of ``payloads``."""
    files = spark.read.option("recursiveFileLookup", True).text(root, wholetext=True).select(
        F.col("value").alias("body"), F.url_decode("_metadata.file_path").alias("_path"))
    request = F.str_to_map(F.url_decode(F.regexp_extract("_path", "/request=([^/]*)/", 1)),
                           F.lit("&"), F.lit("="))
    fields = {f: F.url_decode(F.try_element_at("_request", F.lit(f))) for f in FIELDS}
    fields["fetched_at"] = F.timestamp_micros(fields["fetched_at"].try_cast("bigint"))
    return files.withColumn("_request", request).select(
        *[fields[f].alias(f) for f in FIELDS], "body")


def scan_plain_folders(spark: SparkSession, folders: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Response files whose folder alone tells what was asked, in the layout of ``payloads``.

    ``folders`` lists (path, function, symbol, interval). Files at any depth below a path
    belong to it, and to the deepest of several. ``fetched_at`` is unknown; ``file`` is
    added. Spark passes over files without a single byte.
    """
    if not folders:
        return spark.createDataFrame([], f"{schemas.PAYLOADS}, file string")
    known = {qualified(spark, path): request for path, *request in folders}
    given = F.create_map(*[e for path, request in known.items() for e in (
        F.lit(path), F.struct(*[F.lit(v).cast("string").alias(f) for f, v in zip(FIELDS, request)]))])
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.size(parts) - 1, F.lit(1), F.lit(-1)),
                        lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    folder = F.get(F.filter(above, lambda p: F.map_contains_key(given, p)), F.lit(0))
    # A folder below another one is read with it.
    tops = [path for path in known if not any(path.startswith(f"{other}/") for other in known)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(tops)
    return files.select(F.element_at(given, folder).alias("_asked"), "content", "path").select(
        "_asked.*", F.lit(None).cast("timestamp").alias("fetched_at"), F.col("content").cast("string").alias("body"),
        F.col("path").alias("file"))
