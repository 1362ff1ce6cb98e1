"""Remove passages of lines that occurred before, in SQL functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.workers import join_groups, stored

WINDOW_LINES = 3


def _runs(documents: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """One row per run of ``size`` lines: its document, first line and line hashes.

    The three hashes together are the run's key: equal keys mean equal runs. Runs
    of blank lines are left out.
    """
    hashes = F.transform(F.split(F.col(text), "\n"), lambda line: F.when(
        F.trim(line) == "", F.lit(0).cast("long")).otherwise(F.xxhash64(line)))
    shifted = [F.slice(hashes, k + 1, 10 ** 9).alias(f"h{k}") for k in range(size)]
    keys = [f"h{k}" for k in range(size)]
    runs = documents.select(F.col(doc_id).alias("_doc"),
                            F.posexplode(F.arrays_zip(*shifted)).alias("line", "run"))
    return runs.select("_doc", "line", *[F.col("run")[k].alias(k) for k in keys]).where(
        F.col(keys[-1]).isNotNull() & (F.greatest(*keys, F.lit(0)) != F.least(*keys, F.lit(0))))


def without_repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           window_lines: int = WINDOW_LINES) -> DataFrame:
    """Drop every line of a three-line run that occurred before, in any document.

    Lines end at ``\\n``. Runs overlap; of equal runs, the one with the smallest
    document id, then the earliest, stays. All lines of the others go, so that a
    long repeated passage disappears whole. Runs of blank lines don't count, and
    texts of fewer lines stay as they are.

    Returns all rows and columns of ``documents`` with the text that is left, and
    ``n_lines`` and ``n_removed`` appended (existing columns of those names are
    replaced). Null texts stay null, with no lines; rows with a null id stay as
    they are. Rows with the same id count as one document: a line removed in one
    goes from all of them.
    """
    keys = [f"h{k}" for k in range(window_lines)]
    runs = stored(_runs(documents.where(F.col(doc_id).isNotNull()), doc_id, text, window_lines),
                  "line-runs")
    # Each task first sums up its own runs, so a run in every document shuffles few rows.
    repeated = stored(runs.groupBy(*keys).agg(
        F.count("*").alias("n"), F.min(F.struct("_doc", "line")).alias("kept")).where("n > 1"),
        "repeated-runs")
    covered = (join_groups(runs, repeated, keys)
               .where(F.struct("_doc", "line") != F.col("kept"))
               .groupBy("_doc").agg(F.collect_set("line").alias("starts"))
               .select("_doc", F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(
                   s, s + window_lines - 1)))).alias("_gone")))
    # Texts travel as lines, cut below the join, so that each is split only once.
    cut = documents.withColumn(text, F.split(F.col(text), "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size(text) - 1), F.col("_gone"))
    kept_lines = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(
        F.transform(left, lambda k: F.get(F.col(text), k)))
    return (cut.join(covered, cut[doc_id] == covered["_doc"], "left")
            .withColumns({"n_lines": F.coalesce(F.array_size(text), F.lit(0)),
                          "n_removed": F.coalesce(F.array_size("_gone"), F.lit(0)),
                          text: F.array_join(kept_lines, "\n")})
            .drop("_doc", "_gone"))
