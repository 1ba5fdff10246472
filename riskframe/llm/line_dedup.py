"""Removal of boilerplate: lines that many sites repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.shared import corpus_table, free_name, hot_join, saved


def _bare(line: Column) -> Column:
    """A line without white space at its ends."""
    return F.trim(line, F.lit(" \t\r\x0b\x0c"))


def _line_key(line: Column) -> Column:
    return F.xxhash64(_bare(line))


def boilerplate_lines(docs: DataFrame, min_sites: int, id_col: str, text_col: str, site_col: str
                      ) -> tuple[DataFrame, DataFrame]:
    """All line occurrences ``(id, line, site, witness)`` and the keys of the boilerplate lines.

    A text that several sites carry unchanged is one witness for its lines, whichever the
    site; any other text speaks for its site. Both columns are null where the site is."""
    lines = docs.select(F.col(id_col).alias("id"), F.col(site_col).isNotNull().alias("placed"),
                        F.xxhash64(F.col(site_col)).alias("site"),
                        F.filter(F.transform(F.split(text_col, "\n"), lambda x: F.when(_bare(x) != "", _line_key(x))),
                                 lambda k: k.isNotNull()).alias("k"))
    texts = saved(lines.select("id", F.when(F.col("placed"), F.col("site")).alias("site"),
                               F.when(F.col("placed"), F.xxhash64("k")).alias("copy"), "k").where(F.size("k") > 0), "texts")
    copied = texts.groupBy("copy").agg(F.min("site").alias("a"), F.max("site").alias("b")).where("a <> b").select(
        "copy", F.lit(True).alias("copied"))
    witness = F.when(F.col("copied"), F.xxhash64(F.lit("copy"), "copy")).otherwise(F.col("site")).alias("witness")
    seen = saved(hot_join(texts, copied, "copy", "left").select("id", "site", witness, F.explode("k").alias("line")), "lines")
    # A sketch of this size is off by about 1.3% at one standard deviation.
    margin = max(1, round(0.06 * min_sites))
    fewest = F.least("sites", "witnesses")
    common = saved(seen.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites"),
        F.hll_sketch_estimate(F.hll_sketch_agg("witness")).alias("witnesses")).where(fewest >= min_sites - margin), "common-lines")
    near = common.where(fewest <= min_sites + margin).select("line")
    exact = (seen.join(near, "line").groupBy("line")
             .agg(F.count_distinct("site").alias("sites"), F.count_distinct("witness").alias("witnesses"))
             .where(fewest >= min_sites).select("line"))
    return seen, saved(common.where(fewest > min_sites + margin).select("line").union(exact), "boilerplate")


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id", text_col: str = "text",
                       site_col: str = "source") -> DataFrame:
    """The documents with cross-site boilerplate lines taken out of their texts.

    A line (white space at its ends aside) is boilerplate if at least ``min_sites`` distinct
    sites carry it, whatever stands around it. A text that several sites copy unchanged counts
    once for all of them, so copying a page makes neither its lines nor its site's heading
    boilerplate; such documents stay whole, for document deduplication.

    HyperLogLog sketches per line estimate both numbers; lines near the threshold are
    counted exactly. All rows and columns are returned, with
    ``n_lines_removed`` added (underscores follow if that name is taken). A null text
    stays null, a text of nothing but boilerplate becomes empty. A document without a
    site adds to no line's sites but is cleaned like others; one without an id is left
    as it is. Rows that repeat an id are cleaned alike.
    """
    seen, boilerplate = boilerplate_lines(docs, min_sites, id_col, text_col, site_col)
    key, drop, removed = (free_name(docs, n) for n in ("_doc", "_drop", "n_lines_removed"))
    hits = seen.select(F.col("id").alias(key), "line").join(boilerplate, "line").groupBy(key).agg(
        F.collect_set("line").alias(drop))
    joined = docs.join(hits, docs[id_col] == hits[key], "left")
    parts = F.split(text_col, "\n")
    rest = F.filter(parts, lambda x: ~F.array_contains(drop, _line_key(x)))
    gone = F.col(drop).isNotNull() & F.col(text_col).isNotNull()
    return joined.select(
        *[F.when(gone, F.concat_ws("\n", rest)).otherwise(F.col(c)).alias(c) if c == text_col else docs[c]
          for c in docs.columns],
        F.when(gone, F.size(parts) - F.size(rest)).otherwise(0).alias(removed))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` with the lines removed that ten or more sources repeat."""
    return remove_boilerplate(corpus_table(spark, tables_dir, "documents"))
