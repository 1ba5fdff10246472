"""Near-duplicate documents: MinHash bands find candidates, odd sketches rule most
of them out, and full word-shingle sets confirm the rest."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.shared import connected_components, corpus_table, hot_join, prefilter, saved
from riskframe.llm.words import GOLDEN, hash_words, mix, slices

# 24 bands of 4 MinHashes: two documents of similarity 0.85 share no band with a
# probability of 2e-8, and of similarity 0.8 with 3e-6.
BANDS, ROWS = 24, 4
MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Odd sketches: the parity of the smallest shingle hashes in a bitmap of SKETCH_BITS.
SAMPLES, SKETCH_BITS = 1024, 2048
# Documents and shingles that one task compares at a time.
BLOCK_DOCS, BLOCK_SHINGLES = 2000, 2_000_000


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words, back to back, and
    where each text's begin. A shorter text has its whole word sequence as its only
    shingle, a text without words none."""
    words = hash_words(texts)
    n = len(words.hashes)
    rolling = np.zeros(max(n - width + 1, 0), dtype=np.uint64)
    for k in range(width):
        rolling = mix((rolling + GOLDEN) ^ words.hashes[k:k + len(rolling)])
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= width:
            s = np.sort(rolling[a:b - width + 1])
            sets.append(s[np.concatenate([[True], s[1:] != s[:-1]])] if len(s) > 1 else s)
        elif b > a:
            whole = np.zeros(1, dtype=np.uint64) + np.uint64(b - a)
            for w in words.hashes[a:b]:
                whole = mix((whole + GOLDEN) ^ w)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)), first


def _signatures(width: int, count: Callable[[pa.Array], np.ndarray] | None
                ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: all columns but the text, set size, two sums that identify the set, its
    band keys, and what ``count`` makes of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            shingles, first = shingle_sets(batch.column("text"), width)
            size = np.diff(first)
            full = np.flatnonzero(size)
            sums = np.zeros((2, len(size)), dtype=np.uint64)
            keys = np.zeros((len(full), BANDS), dtype=np.uint64)
            if len(full):
                at = first[:-1][full]
                for row, salt in zip(sums, (1, 2)):
                    row[full] = np.add.reduceat(mix(shingles ^ np.uint64(salt)), at)
                for k, m in enumerate(MULTIPLIERS):
                    band = k // ROWS
                    if k % ROWS == 0:
                        keys[:, band] = np.uint64(band)
                    keys[:, band] = mix((keys[:, band] + GOLDEN) ^ np.minimum.reduceat(shingles * m, at))
            ends = np.concatenate([[0], np.cumsum((size > 0) * BANDS)]).astype(np.int32)
            kept = batch.drop_columns(["text"])
            yield pa.record_batch({
                **dict(zip(kept.schema.names, kept.columns)), "n_shingles": pa.array(size, pa.int64()),
                "set_a": pa.array(sums[0].view(np.int64)), "set_b": pa.array(sums[1].view(np.int64)),
                "bands": pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64))),
                **({} if count is None else {"counted": pa.array(count(batch.column("text")), pa.int64())})})

    return run


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity bitmap of a sorted set's ``SAMPLES`` smallest hashes."""
    flips = np.bincount((mix(shingles[:SAMPLES]) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.uint64)


def _linked_in_group(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the position of the first set that it is linked with, directly or
    through others.

    Two bitmaps differ in at most as many bits as their sets do in elements, so sets
    of up to ``SAMPLES`` shingles are ruled out without error. Larger sets are sampled: at
    similarity 0.8 they differ in at most 340 bits on average (when one set holds the
    other), with a standard deviation of 20, and unrelated ones in about 890. The cut at
    500 therefore loses no link. What is left is confirmed on the full sets, unless other
    links have joined the two already."""
    n = len(sets)
    parent = list(range(n))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    size = np.array([len(s) for s in sets])
    bitmaps = np.array([odd_sketch(s) for s in sets])
    for i in range(n - 1):
        differ = np.bitwise_count(bitmaps[i + 1:] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
        both = size[i + 1:] + size[i]
        sampled = np.maximum(size[i + 1:], size[i]) > SAMPLES
        close = np.where(sampled, differ <= 500, differ * (100 + percent) <= (100 - percent) * both)
        for j in (np.flatnonzero(close) + i + 1).tolist():
            a, b = root(i), root(j)
            if a == b or min(size[i], size[j]) * 100 < percent * max(size[i], size[j]):
                continue
            merged = np.sort(np.concatenate([sets[i], sets[j]]))
            common = int((merged[1:] == merged[:-1]).sum())
            if 100 * common >= percent * (len(merged) - common):
                parent[max(a, b)] = min(a, b)
    return np.array([root(i) for i in range(n)])


def _links(width: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Edges that connect the linked documents of a group of candidates."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("component", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, component = group["id"].to_numpy(), group["component"].to_numpy()
        shingles, first = shingle_sets(pa.concat_arrays(group["text"].chunks), width)
        a, b = [], []
        cuts = np.concatenate([[0], np.flatnonzero(component[1:] != component[:-1]) + 1, [len(ids)]])
        for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            heads = _linked_in_group([shingles[first[i]:first[i + 1]] for i in range(lo, hi)], percent) + lo
            away = np.flatnonzero(heads != np.arange(lo, hi)) + lo
            a.append(ids[away])
            b.append(ids[heads[away - lo]])
        return pa.table({"a": pa.array(np.concatenate(a), pa.int64()), "b": pa.array(np.concatenate(b), pa.int64())})

    return run


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """Documents connected through shared bands: ``(node, component)``. Two similar
    documents always share a group; whether they are linked is settled later."""
    bands = saved(sets.select("id", F.explode("bands").alias("band")), "bands")
    first = bands.groupBy("band").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = hot_join(bands, first.select("band", "b"), "band").select(F.col("id").alias("a"), "b")
    return connected_components(edges)


SET = ["set_a", "set_b", "n_shingles"]


def sign_texts(texts: DataFrame, shingle_words: int, count: Callable[[pa.Array], np.ndarray] | None = None) -> DataFrame:
    """One written row per row of ``texts`` (``id``, ``text`` and any others): the columns but the
    text, what identifies the shingle set (``SET``), its ``bands``, and ``counted`` if ``count`` is given."""
    others = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema.fields if f.name != "text"]
    made = ["n_shingles long", "set_a long", "set_b long", "bands array<long>", *(["counted long"] if count else [])]
    return saved(texts.mapInArrow(_signatures(shingle_words, count), ", ".join(others + made)), "signatures")


def similar_sets(texts: DataFrame, signed: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The component of every shingle set ``(*SET, component_id)``: the smallest id of the texts
    that links reach. Texts of different sets must differ in their id."""
    sets = saved(signed.where("n_shingles > 0").groupBy(*SET)
                 .agg(F.min("id").alias("id"), F.min_by("bands", "id").alias("bands")).where("id is not null"), "sets")
    groups = saved(_candidate_groups(sets), "groups").join(sets.select(F.col("id").alias("node"), "n_shingles"), "node")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("shingles"))
    blocks = sizes.withColumn("blocks", F.ceil(F.greatest(F.col("docs") / BLOCK_DOCS, F.col("shingles") / BLOCK_SHINGLES)))
    total = sizes.agg(F.sum("docs"), F.sum("shingles")).collect()[0]
    buckets = int(max((total[0] or 0) / BLOCK_DOCS, (total[1] or 0) / BLOCK_SHINGLES)) + 1
    # A small group shares a task with others; a large one is cut into blocks, and
    # every two blocks meet in a task of their own.
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j")))
                   ).otherwise(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: F.struct(
                       F.least(k, block).alias("i"), F.greatest(k, block).alias("j"))))
    placed = saved(hot_join(groups, blocks.select("component", "blocks"), "component").select(
        F.col("node").alias("id"), "component", pairs.alias("pairs"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(buckets))).otherwise(F.col("component"))
        .alias("bucket"), (F.col("blocks") > 1).alias("large")), "placed")
    candidates = prefilter(texts, placed, "id").join(placed, "id").select("id", "text", "component", "bucket", "large", F.inline("pairs"))
    links = candidates.groupBy("large", "bucket", "i", "j").applyInArrow(_links(shingle_words, percent), "a long, b long")
    components = connected_components(links)
    return saved(sets.select(*SET, F.col("id").alias("node")).join(components, "node", "left")
                   .select(*SET, F.coalesce("component", "node").alias("component_id")), "labels")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets are similar.

    Words are runs outside ASCII white space, A-Z lower-cased. A document's set holds
    its distinct runs of ``shingle_words`` words, or its whole word sequence if that is
    shorter. Documents are linked when ``100 * |A and B| >= percent * |A or B|``
    (``percent`` from 80), always confirmed on the full sets. Returns per input row:
    the id, ``n_shingles``, ``component_id`` (smallest id that links reach) and ``kept``.

    Equal sets are folded into one first. Bands connect the rest into candidate groups,
    and each group is compared in blocks of bounded size, which report only enough
    links to connect it, never all pairs.

    Texts that are null, empty or blank are linked with nothing. A row without an id
    joins the component of equal sets, if there are any. Of repeated ids, each row is
    judged by its own text. Other columns are not read.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = sign_texts(texts, shingle_words)
    out = signed.drop("bands").join(similar_sets(texts, signed, shingle_words, percent), SET, "left")
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      component.eqNullSafe(F.col("id")).alias("kept"))


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 85% of their three-word shingles."""
    return near_duplicates(corpus_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
