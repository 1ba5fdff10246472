"""Steps that several corpus operators share: written intermediate tables, joins
that survive hot keys, and connected components."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import work_path


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the corpus folder as it is stored."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column is called so in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table into the shared working folder and read it back.

    Later steps then start from the files, not from the whole history of the job,
    and a lost executor costs only its own tasks."""
    path = work_path(df.sparkSession, "corpus", f"{label}-{uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hot_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` when one value may hold a large share of ``left``.

    A side that was grouped by the key would keep that layout, and its partitions
    could not be split. With the key's hash as a second key both sides are shuffled
    for this join, so adaptive execution can share a hot key between tasks."""
    hashed = "_hash_of_key"
    return (left.withColumn(hashed, F.xxhash64(key))
            .join(right.withColumn(hashed, F.xxhash64(key)), [hashed, key], how).drop(hashed))


def prefilter(df: DataFrame, wanted: DataFrame, key: str, slots: int = 1 << 20) -> DataFrame:
    """Most rows of ``df`` whose key is not in ``wanted`` go before a join shuffles them.

    Keys are hashed to ``slots`` numbers and only the numbers are broadcast, so at most
    that many rows whatever the size of ``wanted``. No wanted row is lost."""
    slot = free_name(df, "_slot")
    found = wanted.select(F.pmod(F.xxhash64(key), F.lit(slots)).alias(slot)).distinct()
    return df.withColumn(slot, F.pmod(F.xxhash64(key), F.lit(slots))).join(F.broadcast(found), slot, "left_semi").drop(slot)


def _sum(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).collect()[0]
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the graph with edges ``(a, b)``: one row ``(node, component)`` per
    node, the component being its smallest node.

    Every round links each node's neighbours to the smallest of them, first the
    larger neighbours, then the smaller ones, until nothing changes; the number of
    rounds grows with the logarithm of the graph's size. Nothing is gathered on the
    driver but a count and a checksum."""
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "edges")
    before = _sum(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (hot_join(both, least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        large = saved(large, "edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (hot_join(large, least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct())
        edges = saved(small, "edges")
        after = _sum(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
