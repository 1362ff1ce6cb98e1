"""Streaming sources over the landing zone and the saved responses."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.sources.landing import NO_TEXT

PIECE_BYTES = "spark.sql.files.maxPartitionBytes"
OPEN_BYTES = "spark.sql.files.openCostInBytes"
DEFAULT_PIECE, SMALL_PIECE, SMALL_OPEN = "134217728b", "16777216b", "524288b"


def landed_files_stream(spark: SparkSession, landing_root: str,
                        max_files_per_trigger: int | None = None,
                        file_identity: str = "directory") -> DataFrame:
    """Landed CSV files below ``landing_root`` as a stream of all-text rows.

    Each file is taken once (the checkpoint records it) and wholly within
    one micro-batch; files are taken oldest first. ``ingest_seq`` is cast to
    bigint. ``file_path`` identifies the landed file. With ``file_identity``
    ``directory`` it is the folder and the arrival stamp that all rows of a file
    share: a folder can hold many files of a symbol, and a file landed again,
    under a new name, is still the same one. With ``path`` it is the file itself.
    """
    reader = (spark.readStream.schema(schemas.LANDED_CSV)
                   .option("header", "true").option("enforceSchema", "false")
                   .option("ignoreLeadingWhiteSpace", "false")
                   .option("ignoreTrailingWhiteSpace", "false")
                   .option("nullValue", NO_TEXT)
                   .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.csv(landing_root)
    path = F.col("_metadata.file_path")
    if file_identity == "directory":
        # Plain text functions: the path comes with every row, and a pattern takes longer.
        name = F.substring_index(path, "/", -2)
        name = F.when(name.startswith("fetch="), name).otherwise(F.substring_index(path, "/", -1))
        path = F.concat_ws("#", F.left(path, F.length(path) - F.length(name) - 1), "ingest_seq")
    elif file_identity != "path":
        raise ValueError("file_identity must be 'directory' or 'path'")
    return df.select(*[F.col(c) for c in schemas.LANDED_TEXT_COLUMNS],
                     F.col("ingest_seq").cast("bigint").alias("ingest_seq"),
                     path.alias("file_path"))


def payloads_stream(spark: SparkSession, payload_root: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Saved responses (Parquet files below ``payload_root``) as a stream."""
    reader = spark.readStream.schema(schemas.PAYLOADS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(payload_root)


@contextmanager
def small_pieces(spark: SparkSession) -> Iterator[None]:
    """Let the session read files in small pieces meanwhile, unless a size was set by hand.

    A piece of Spark's default size holds a million landed rows or more, so one task
    would read most of a feed's larger files while the others wait.
    """
    if spark.conf.get(PIECE_BYTES) != DEFAULT_PIECE:
        yield
        return
    opening = spark.conf.get(OPEN_BYTES)
    spark.conf.set(PIECE_BYTES, SMALL_PIECE)
    spark.conf.set(OPEN_BYTES, SMALL_OPEN)  # as many small files in a piece as before
    try:
        yield
    finally:
        spark.conf.set(PIECE_BYTES, DEFAULT_PIECE)
        spark.conf.set(OPEN_BYTES, opening)


def run_until_drained(writer, name: str | None = None) -> None:
    """Start a stream with an available-now trigger and wait until it has drained.

    Everything present at start is processed (in as many micro-batches as
    the source's rate limits give), then the query stops. Rerunning with the
    same checkpoint resumes with the files that arrived since.
    """
    if name:
        writer = writer.queryName(name)
    with small_pieces(SparkSession.active()):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
