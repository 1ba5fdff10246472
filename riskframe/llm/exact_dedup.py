"""Exact duplicates of whole texts, found by merging runs of digests in rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.shared import corpus_table, saved

RUNS = 64
FAN_IN = 8

EXACT_COPIES_SQL = """
WITH d AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g')) AS text_sha256
           FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark which document of each group of equal texts stays.

    Texts are equal when they are the same after every run of ASCII white space
    became one space; a null text is empty. Returns one row per input row: the id,
    ``keep_id`` (smallest id of the group), ``group_size``, ``kept`` and
    ``text_sha256``.

    Each input partition is a run of digests. Runs exchange and merge ``FAN_IN`` at
    a time; a merge keeps one row per digest with its smallest id, so a text with a
    third of all copies is a handful of rows after the first round. Merged rows agree
    in SHA-256, length and a second hash.

    Rows without an id stay only if their whole group has none. Rows that repeat both
    id and text are marked alike. Other columns are not read.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    digests = docs.select(F.col(id_col).alias("id"), text.alias("t")).select(
        "id", F.sha2(F.col("t").cast("binary"), 256).alias("sha"), F.xxhash64("t").alias("check"),
        F.octet_length("t").alias("bytes"))
    digests = saved(digests, "digests")
    same = ["sha", "check", "bytes"]
    merged = digests.select(*same, F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                            F.pmod(F.spark_partition_id(), F.lit(RUNS)).alias("run"))
    runs = RUNS
    while runs > 1:
        runs = -(-runs // FAN_IN)
        merged = (merged.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int")).groupBy("run", *same)
                  .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    return digests.join(merged.drop("run"), same).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"))


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of every text in ``documents`` stays, with its digest and group size."""
    return exact_duplicates(corpus_table(spark, tables_dir, "documents"))
