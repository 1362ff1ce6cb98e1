"""Write flat token files, and count their documents' tokens without an index."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.workers import prepare, stored
from barlake.sources.paths import qualified

BLOCK_TOKENS = 4_000_000


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The filesystem and path of a URI, as Spark writes it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    try:
        return fs.FileSystem.from_uri(f"s3:{rest}" if scheme in ("s3a", "s3n") else uri)
    except pa.ArrowInvalid as error:
        raise ValueError(f"token files can't be kept at {uri}: use HDFS, S3, GCS or a shared folder") from error


def write_token_files(documents: DataFrame, codec: Broadcast, folder: str, separator: int,
                      doc_id: str = "doc_id", text: str = "text", dtype: str = "<u2") -> DataFrame:
    """Write each document's tokens and then ``separator``, one flat file per task.

    The files hold nothing but numbers of type ``dtype``. Names of special tokens in
    a text are ordinary text, so ``separator`` only stands at ends. ``folder`` is a
    folder that all executors can write to; without a scheme, it is one of Spark's
    default filesystem. Returns the order of documents: ``file`` (its name),
    ``document`` (0, 1, ...) and ``doc_id``. Files of failed attempts aren't listed.

    Null and empty texts are documents without tokens. Repeated and null ids stay as
    they are, and other columns aren't read.
    """
    folder = qualified(documents.sparkSession, folder)
    prepare(documents.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _open_folder(folder)
        store.create_dir(path, recursive=True)
        name, written, out = f"tokens-{uuid.uuid4().hex}.bin", 0, None
        for batch in batches:
            ids, ends = codec.value.encode(batch["text"].tolist(), special=False)
            out = out or store.open_output_stream(f"{path}/{name}")
            out.write(np.insert(ids, ends, separator).astype(dtype).tobytes())
            # Missing ids are marked: a null would turn them all into floats, which round large ones.
            yield pd.DataFrame({"file": name, "document": written + np.arange(len(batch)),
                                "doc_id": pd.arrays.IntegerArray(batch["doc_id"].to_numpy(np.int64),
                                                                 batch["unnamed"].to_numpy(bool))})
            written += len(batch)
        if out:
            out.close()

    named = documents.select(F.coalesce(doc_id, F.lit(0)).alias("doc_id"), F.col(doc_id).isNull().alias("unnamed"),
                             F.col(text).alias("text"))
    return stored(named.mapInPandas(write, "file string, document long, doc_id long"), "token-order")


def token_counts(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Count the tokens of every document in the flat token files of ``folder``.

    Returns ``file`` (name), ``document`` (0, 1, ... in the file) and ``n_tokens``
    without the separator. Tokens after a file's last separator are one more
    document; an empty file has none. Files are read in blocks, so that one huge
    file keeps many tasks busy. A document may span any number of blocks: the last
    separator before a block comes from a running maximum over the blocks before it.
    """
    prepare(spark)
    width = np.dtype(dtype).itemsize
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder)
             .select("path", (F.col("length") / width).cast("long").alias("tokens")).where("tokens > 0"))
    blocks = files.withColumn("block", F.explode(F.sequence(
        F.lit(0), F.ceil(F.col("tokens") / block_tokens).cast("int") - 1))).repartition("path", "block")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                store, path = _open_folder(row.path)
                first = row.block * block_tokens
                count = min(block_tokens, row.tokens - first)
                with store.open_input_file(path) as file:
                    ids = np.frombuffer(file.read_at(count * width, first * width), dtype)
                ends = first + np.flatnonzero(ids == separator)
                if first + count == row.tokens and ids[-1] != separator:
                    ends = np.append(ends, row.tokens)  # the end of the file ends a document too
                yield pd.DataFrame({
                    "path": [row.path], "block": [row.block], "found": [len(ends)],
                    "first": [ends[0] if len(ends) else None], "last": [ends[-1] if len(ends) else None],
                    "later": [np.diff(ends) - 1]})

    scanned = stored(blocks.mapInPandas(
        scan, "path string, block int, found long, first long, last long, later array<long>"), "token-blocks")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = scanned.where("found > 0").select(
        "path", "block", F.coalesce(F.sum("found").over(before), F.lit(0)).alias("earlier"),
        (F.col("first") - F.coalesce(F.max("last").over(before), F.lit(-1)) - 1).alias("opening"))
    return (scanned.join(starts, ["path", "block"])
            .select("path", "earlier", F.posexplode(F.concat(F.array("opening"), "later")).alias("k", "n_tokens"))
            .select(F.element_at(F.split("path", "/"), -1).alias("file"),
                    (F.col("earlier") + F.col("k")).alias("document"), "n_tokens"))


def document_tokens(order: DataFrame, counts: DataFrame) -> DataFrame:
    """The counts of :func:`token_counts` for the documents of :func:`write_token_files`.

    Fails if a document has no count, as when the driver can't see an executor's files.
    """
    missing = F.raise_error(F.concat(F.lit("no token count for a document of "), "file")).cast("long")
    return order.join(counts, ["file", "document"], "left").select(
        "doc_id", "file", "document", F.coalesce("n_tokens", missing).alias("n_tokens"))
