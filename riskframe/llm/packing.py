"""Packing of documents into training sequences of fixed length."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskframe.llm.encode import encoder
from riskframe.llm.near_dedup import SET, sign_texts, similar_sets
from riskframe.llm.shared import corpus_table, hot_join, saved
from riskframe.llm.token_files import read_tokenizer
from riskframe.llm.words import slices

SEQUENCE_TOKENS = 2048
# Documents are packed in groups of about this many, chosen by the hash of their id.
GROUP_DOCS = 2048


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The bin of each item, numbered from 0. Items of one source or one cluster never
    share a bin; numbers below 0 clash with nothing.

    Items are placed from large to small. Open bins are kept in order of the room left
    and carry a bitmap of their sources and one of their clusters. The search starts at
    the smallest room that holds the item and moves on until a bin has neither."""
    rooms: list[tuple[int, int]] = []
    held_sources: list[int] = []
    held_clusters: list[int] = []
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        source = 1 << sources[i] if sources[i] >= 0 else 0
        cluster = 1 << clusters[i] if clusters[i] >= 0 else 0
        at = bisect_left(rooms, (sizes[i], -1))
        while at < len(rooms) and (held_sources[rooms[at][1]] & source or held_clusters[rooms[at][1]] & cluster):
            at += 1
        if at < len(rooms):
            room, b = rooms.pop(at)
        else:
            room, b = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        held_sources[b] |= source
        held_clusters[b] |= cluster
        if room > sizes[i]:
            insort(rooms, (room - sizes[i], b))
        out[i] = b
    return out


def _count_tokens(tokenizer, text: str, tokens: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace each text by its number of token ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, 2 << 20):
            many = encoder(tokenizer.value).count(batch.column(text))
            kept = batch.drop_columns([text])
            yield pa.record_batch([*kept.columns, pa.array(many, pa.int64())],
                                  names=[*kept.schema.names, tokens])

    return run


def count_tokens(docs: DataFrame, text_col: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` in place of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    fields = [f for f in docs.schema.fields if f.name != text_col]
    return docs.mapInArrow(_count_tokens(shared, text_col, "n_tokens"),
                           StructType([*fields, StructField("n_tokens", LongType())]))


def _small_numbers(keys: np.ndarray) -> np.ndarray:
    """Number the keys that occur more than once from 0; others get -1."""
    _, back, many = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(many[back] > 1, (np.cumsum(many > 1) - 1)[back], -1)


def _pack(capacity: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("id", "ascending"), ("tokens", "ascending"), ("cluster", "ascending")])
        tokens = group["tokens"].to_numpy()
        keys = [group[c].fill_null(0).to_numpy() for c in ("source", "cluster")]
        none = [group[c].is_null().to_numpy() for c in ("source", "cluster")]
        numbers = [np.where(n, -1, _small_numbers(k)) for k, n in zip(keys, none)]
        whole, rest = tokens // capacity, tokens % capacity
        left = np.flatnonzero((rest > 0) | (tokens == 0))
        bins = np.array(best_fit(rest[left].tolist(), *(n[left].tolist() for n in numbers), capacity), dtype=np.int64)
        used = int(bins.max(initial=-1)) + 1
        row = np.concatenate([np.repeat(np.arange(len(tokens)), whole), left])
        part = np.concatenate([np.arange(whole.sum()) - np.repeat(np.cumsum(whole) - whole, whole), whole[left]])
        return pa.table({
            "id": group["id"].combine_chunks().take(pa.array(row)), "part": pa.array(part, pa.int64()),
            "group": pa.array(np.full(len(row), group["group"][0].as_py()), pa.int64()),
            "bin": pa.array(np.concatenate([used + np.arange(whole.sum()), bins]), pa.int64()),
            "tokens": pa.array(np.concatenate([np.full(whole.sum(), capacity), rest[left]]), pa.int64())})

    return run


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", tokens_col: str = "n_tokens",
                   source_col: str = "source", cluster_col: str = "cluster") -> DataFrame:
    """Assign documents to sequences of ``capacity`` tokens: one row per document part,
    ``(id, part, sequence_id, n_tokens)``.

    A document longer than a sequence fills whole ones with its first parts, and only the
    rest is packed. Every rest goes to the fullest sequence that has room for it and holds
    neither its source nor its duplicate cluster; so a sequence never repeats a text and
    mixes sources. Nothing is dropped or cut short.

    Documents are packed in groups by the hash of their id, whose size does not depend on
    sources or clusters. A null source or cluster clashes with nothing. Documents of null
    or no tokens take a place without using room. Rows that repeat an id are packed apart.
    Other columns are not read.
    """
    groups = docs.count() // GROUP_DOCS + 1
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(tokens_col), F.lit(0)).cast("long").alias("tokens"),
                       *[F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(n) for c, n in
                         ((source_col, "source"), (cluster_col, "cluster"))])
    grouped = rows.withColumn("group", F.pmod(F.xxhash64("id", "tokens", "cluster"), F.lit(groups)))
    packed = grouped.groupBy("group").applyInArrow(_pack(capacity), "id long, part long, group long, bin long, tokens long")
    return packed.select(F.col("id").alias(id_col), "part", F.format_string("%d-%d", "group", "bin").alias("sequence_id"),
                         F.col("tokens").alias("n_tokens"))


def pack_texts(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_path: str | None = None) -> DataFrame:
    """Count the tokens of ``documents`` rows and pack them; copies that differ only in
    white space or case are one duplicate cluster. This is for documents without near
    duplicates; ``pack_near_copies_apart`` looks for those too."""
    plain = F.xxhash64(F.trim(F.lower(F.regexp_replace("text", r"\s+", " "))))
    texts = docs.select("doc_id", "source", F.when(F.col("text").isNotNull(), plain).alias("cluster"), "text")
    return pack_documents(saved(count_tokens(texts, tokenizer_path=tokenizer_path), "token-counts"), capacity)


def pack_near_copies_apart(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_path: str | None = None) -> DataFrame:
    """Count the tokens of ``documents`` rows and pack them; each group of near duplicates is
    one duplicate cluster.

    A null text counts as an empty one: it takes a place without using room and, like every text
    without words, belongs to no cluster. Ids may be missing or repeated: rows are told apart
    by id and text, and rows that repeat both are one cluster. Equal sizes are placed in order
    of their ids.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    texts = docs.select(F.xxhash64("doc_id", "text").alias("id"), "doc_id", "source", "text")
    signed = sign_texts(texts, 5, lambda text: encoder(tokenizer.value).count(text))
    clusters = similar_sets(texts.select("id", "text"), signed, 5, 80).withColumnRenamed("component_id", "cluster")
    counted = hot_join(signed.withColumn("set", F.xxhash64(*SET)).drop("bands"),
                       clusters.select(F.xxhash64(*SET).alias("set"), "cluster"), "set", "left")
    return pack_documents(saved(counted.select("doc_id", "source", "cluster", F.col("counted").alias("n_tokens")), "token-counts"),
                          capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` packed into sequences of 2,048 tokens."""
    return pack_near_copies_apart(corpus_table(spark, tables_dir, "documents"))
