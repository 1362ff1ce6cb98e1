"""Turn raw documents into packed training sequences, stage by stage.

``STAGES`` lists the stages in order. Each takes the documents that the one before
left and returns the same columns; the last returns pieces of training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import lines, packing, passages, quality_rules, simhash
from barlake.llm.queries import byte_bpe
from barlake.llm.workers import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_rules.clean_texts(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document, or an earlier part, already has."""
    return _recounted(lines.without_repeated_lines(docs), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of similar fingerprints: the one with the smallest id.

    Rows are told apart by number, so of a repeated row one stays, and different texts
    with equal ids all stay. Rows with a null id are compared like the others but come
    last: one of them stays only where no row of the group has an id.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    groups = simhash.simhash_groups(rows, "_row").select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = (rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id")
             .agg(F.min(order).alias("first")).select("first._row"))
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 200 bytes that occur elsewhere, but for one copy of each."""
    cut = passages.without_repeated_passages(docs, keep_first=True, whole_characters=True)
    return _recounted(cut.withColumn("text", F.when(F.size("spans") > 0, F.col("kept").cast("string"))
                                     .otherwise(F.col("text"))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2048 tokens."""
    return packing.packed_sequences(docs, byte_bpe(spark))


def _recounted(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length column following the changed text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(docs.columns)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", keep_one_of_near_copies),
    ("passage dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each one's result is stored for the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
