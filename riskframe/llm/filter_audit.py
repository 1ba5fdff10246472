"""How quality filters interact: what each removes alone, after others, and on average."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.shared import corpus_table, hot_join, saved
from riskframe.llm.term_matrix import term_matrix

# A document fails a filter if it ...
# A: has fewer than 200 words                     B: repeats more than half of its words
# C: has over 2% capital letters A-Z              D: holds one of the characters # $ % & * |
# E: has the same text as a document of a smaller id
FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)
# Parts whose results a task makes at a time.
PARTS_AT_ONCE = 256


def _steps() -> tuple[list[str], np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """For every order of the filters and every step: the order, the step, its filter, and for
    each set of failed filters whether such a document counts in a figure."""
    failed = np.arange(SETS)
    orders, steps, letters = [], [], []
    counts: dict[str, list[np.ndarray]] = {n: [] for n in ("kept", "removed", "redundant", "unique_fails")}
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, k in enumerate(order):
            here = 1 << k
            orders.append("".join(FILTERS[i] for i in order))
            steps.append(step + 1)
            letters.append(k)
            counts["kept"].append(failed & (before | here) == 0)
            counts["removed"].append((failed & here != 0) & (failed & before == 0))
            counts["redundant"].append((failed & here != 0) & (failed & before != 0))
            counts["unique_fails"].append(failed == here)
            before |= here
    return orders, np.array(steps), np.array(letters), {n: np.array(c).astype(np.int64).T for n, c in counts.items()}


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All figures of each part, from its number of documents per set of failed filters."""
    orders, steps, letters, counts = _steps()
    total = np.array([counts["removed"][:, letters == k].sum(axis=1) for k in range(len(FILTERS))]).T
    for batch in batches:
        for at in range(0, batch.num_rows, PARTS_AT_ONCE):
            parts = batch.slice(at, PARTS_AT_ONCE)
            cells = parts.column("cells").flatten()
            row = np.repeat(np.arange(parts.num_rows), parts.column("cells").value_lengths().to_numpy())
            docs = {}
            for name in ("n", "good", "toxic"):
                docs[name] = np.zeros((parts.num_rows, SETS), dtype=np.int64)
                docs[name][row, cells.field("failed").to_numpy()] = cells.field(name).to_numpy()
            figures = {name: docs["n"] @ c for name, c in counts.items()}
            figures |= {"good_lost": docs["good"] @ counts["removed"], "toxic_lost": docs["toxic"] @ counts["removed"],
                        "shapley": (docs["n"] @ total)[:, letters]}
            yield pa.record_batch({
                "part": parts.column("part").take(pa.array(np.repeat(np.arange(parts.num_rows), len(orders)))),
                "filter_order": pa.array(orders * parts.num_rows), "step": pa.array(np.tile(steps, parts.num_rows), pa.int32()),
                **{name: pa.array(f.reshape(-1)) for name, f in figures.items()}})


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Per document: ``id``, ``part`` and ``failed``, the set of filters that it fails, bit k
    standing for the k-th letter of ``FILTERS``.

    Word counts are row sums of the document-term matrix, distinct words its entries."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), (100 * capitals > 2 * F.length(text)).alias("c"),
                       text.rlike("[#$%&*|]").alias("d"), text.alias("text"))
    words, distinct = F.aggregate("times", F.lit(0).cast("long"), lambda total, n: total + n), F.size("terms")
    judged = saved(term_matrix(rows)[0].select("doc.*", (words < 200).alias("a"), (100 * distinct < 50 * words).alias("b")), "judged")
    copied = judged.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    marked = hot_join(judged, copied.select("digest", "first"), "digest", "left").withColumn(
        "e", F.coalesce(F.col("id") > F.col("first"), F.lit(False)))
    return marked.select("id", "part", sum(F.when(F.col(name.lower()), 1 << k).otherwise(0) for k, name in enumerate(FILTERS))
                         .alias("failed"))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """Apply the filters in every order and count, per part of the corpus, order and step:

    ``kept`` documents after the step, those ``removed`` by it, ``redundant`` ones (they fail its
    filter but went earlier), ``unique_fails`` (they fail no other filter), removed documents
    labelled good or toxic (``good_lost``, ``toxic_lost``), and ``shapley``: what the filter
    removes, summed over all orders.

    A null part counts as an empty name, a null text as an empty text. A row without an id
    copies nothing and has no labels. Rows that repeat an id are judged apart and share its
    labels; of several labels of an id, the highest counts. Only one number per part and set
    of failed filters is gathered, so no part is too large. Other columns are not read.
    """
    marks = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = failed_filters(docs, id_col, text_col, part_col).join(marks, "id", "left")
    cells = judged.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"),
                                                 F.count_if("toxic").alias("toxic"))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    return parts.mapInArrow(_audit, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                    "unique_fails long, good_lost long, toxic_lost long, shapley long")


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filters' interaction over ``documents``, per source."""
    return audit_filters(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "labels"))
