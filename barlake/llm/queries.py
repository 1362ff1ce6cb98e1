"""Ready-to-run jobs over a folder of corpus tables.

``TOKENIZER_DIR`` names the folder that holds the vocabulary files.
"""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import (boosted_quality, bpe, divergence, fill_middle, language, lattice, lines, packing,
                         passages, quality_rules, simhash, url_filter)
from barlake.llm.workers import prepare

# Verdict on pages by host and path; the longest fitting rule counts.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def byte_bpe(spark: SparkSession) -> Broadcast:
    """The codec of the 50k byte-level vocabulary."""
    return bpe.shared_codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _fold(doc_id: str, folds: int) -> Column:
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; a checksum stands for the tokens."""
    pieces = packing.packed_sequences(_table(spark, data_dir, "documents"), byte_bpe(spark))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``embeddings`` linked by a cosine of at least 0.95."""
    return lattice.similar_vectors(_table(spark, data_dir, "embeddings"))


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.rule_report(_table(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                         "component_id")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from training."""
    documents = _table(spark, data_dir, "documents")
    held_out = _fold("doc_id", 4) == 2
    model = language.train(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"),
                            language.identified("text", model).alias("found")).select(
        "doc_id", "held_out", "found.*")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cutting all repeated passages of 200 bytes takes from every document."""
    cut = passages.without_repeated_passages(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without runs of lines that occurred before."""
    return lines.without_repeated_lines(_table(spark, data_dir, "documents"))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its tokens and of their decoded text."""
    both = bpe.encoded_and_decoded("text", byte_bpe(spark))
    return _table(spark, data_dir, "documents").select("doc_id", both.alias("r")).select(
        "doc_id", F.size("r.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("r.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("r.text", 256).alias("decoded_sha256"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from training."""
    documents = _table(spark, data_dir, "documents")
    held_out = _fold("doc_id", 5) == 0
    model = boosted_quality.train(documents, _table(spark, data_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"),
                              boosted_quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, judged by its URL."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged for filling in the middle; digests stand for the texts."""
    done = fill_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    return done.withColumn("r", fill_middle.digests("output", "form")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "r.*")


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their use of words."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))
