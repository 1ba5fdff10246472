"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and returns
a DataFrame, which is written before the next step reads it; all but the last return
the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontaminate import mark_leaks
from riskframe.llm.language_id import UNKNOWN, identify_language
from riskframe.llm.line_dedup import remove_boilerplate
from riskframe.llm.near_dedup import near_duplicates
from riskframe.llm.packing import pack_texts
from riskframe.llm.shared import corpus_table, free_name, saved


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised."""
    found = free_name(docs, "lang_pred")
    return identify_language(docs, docs).where(F.col(found) != UNKNOWN).select(*docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take cross-site boilerplate lines out of the texts."""
    return remove_boilerplate(docs).select(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    # Ids can be missing or repeated, so rows are told apart by number.
    row = free_name(docs, "_row")
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows, row).select(row, "component_id").join(rows.select(row, "doc_id"), row)
    first = groups.groupBy("component_id").agg(
        F.min_by(row, F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias(row))
    return rows.join(first.select(row), row, "left_semi").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    found = free_name(docs, "item_id")
    return mark_leaks(docs, corpus_table(spark, tables_dir, "benchmark")).where(F.col(found).isNull()).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign what is left to training sequences."""
    return pack_texts(docs)


STAGES = [("language", keep_identified), ("lines", clean_lines), ("near_duplicates", keep_one_of_each),
          ("benchmark", drop_leaks), ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
