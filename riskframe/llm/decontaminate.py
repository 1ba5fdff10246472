"""Documents that contain benchmark passages, found by spaced seeds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.shared import corpus_table, free_name, saved
from riskframe.llm.words import GOLDEN, Words, hash_words, mix, slices, spread

# Places of a passage that a seed reads; a changed word at any other place does not hide
# the passage from it. Items of at least so many words are looked up by these seeds. In
# whatever places a fifth of the words (of 16, for longer items) are replaced, one seed
# fits between them.
SEEDS = {15: ("11110111", "11101000111", "1110011011", "110100101011", "110010110011"),
         10: ("1101011", "10110011", "11001101"),
         5: ("1111", "11101", "11011", "10111")}
# A passage counts from WINDOW words (or the whole item, if shorter) of which 80% agree.
WINDOW, AGREE = 16, 0.8
# Items of fewer words say too little to accuse a document.
LEAST_WORDS = min(SEEDS)
# Words that are compared at a time.
COMPARED_WORDS = 1 << 20
FILTER_BITS = 22
# Benchmark text that tasks hold at a time; more is compared in several passes.
BLOCK_BYTES = 32 << 20

# What separates words, and the characters that are words of their own, because their
# scripts are written without blanks.
BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]+"
SINGLE_WORDS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"


def split_words(texts: pa.Array) -> Words:
    """Hashes of all words of a batch, in any script."""
    texts = pc.replace_substring_regex(texts, BETWEEN_WORDS, " ")
    return hash_words(pc.replace_substring_regex(texts, SINGLE_WORDS, r" \1 "))


def seed_hashes(words: np.ndarray, seed: str) -> np.ndarray:
    """A hash of what the seed reads at every place of a word sequence."""
    out = np.zeros(max(len(words) - len(seed) + 1, 0), dtype=np.uint64)
    for k in (i for i, read in enumerate(seed) if read == "1"):
        out = mix((out + GOLDEN) ^ words[k:k + len(out)])
    return out


class Benchmark:
    """Words and seed hashes of a block of benchmark items."""

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        words = split_words(texts)
        self.ids, self.words, self.first = ids, words.hashes, words.first
        size = np.diff(words.first)
        self.item = np.repeat(np.arange(len(ids)), size)
        least = np.array(sorted(SEEDS))
        kind = np.searchsorted(least, size, side="right") - 1
        self.tables = [self._table(seed, kind == k) for k, n in enumerate(least.tolist()) if (kind == k).any()
                       for seed in SEEDS[n]]

    def _table(self, seed: str, wanted: np.ndarray) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
        hashes = seed_hashes(self.words, seed)
        at = np.arange(len(hashes))
        inside = wanted[self.item[at]] & (self.item[at] == self.item[at + len(seed) - 1])
        hashes, at = hashes[inside], at[inside]
        order = np.argsort(hashes, kind="stable")
        seen = np.zeros(1 << FILTER_BITS, dtype=bool)
        seen[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
        return seed, hashes[order], at[order], seen

    def hits(self, words: Words) -> np.ndarray:
        """Distinct columns of a text, an item, and the batch word that would be the item's
        first if the passages found there lie on each other."""
        found = [np.zeros((3, 0), dtype=np.int64)]
        for seed, hashes, at, seen in self.tables:
            mine = seed_hashes(words.hashes, seed)
            place = np.flatnonzero(seen[(mine >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
            text = np.searchsorted(words.first, place, side="right") - 1
            inside = place + len(seed) <= words.first[text + 1]
            place, text = place[inside], text[inside]
            low, high = (np.searchsorted(hashes, mine[place], side=s) for s in ("left", "right"))
            there = at[spread(low, high - low)]
            item = self.item[there]
            found.append(np.stack([np.repeat(text, high - low), item,
                                   np.repeat(place, high - low) - (there - self.first[item])]))
        every = np.concatenate(found, axis=1)
        every = every[:, np.lexsort(every)]
        return every[:, np.append(True, (every[:, 1:] != every[:, :-1]).any(axis=0))[:every.shape[1]]]

    def leaks(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """``(text, item, agreeing words)`` for each confirmed passage."""
        text, item, place = self.hits(words)
        begin, size = self.first[item], self.first[item + 1] - self.first[item]
        low, high = np.maximum(place, words.first[text]), np.minimum(place + size, words.first[text + 1])
        least = np.minimum(size, WINDOW)
        long = np.flatnonzero(high - low >= least)
        done = np.cumsum((high - low)[long])
        cuts = np.searchsorted(done, np.arange(COMPARED_WORDS, done[-1] if len(done) else 0, COMPARED_WORDS))
        for k in np.split(long, cuts):
            if not len(k):
                continue
            n, need = (high - low)[k], least[k]
            equal = words.hashes[spread(low[k], n)] == self.words[spread((begin + low - place)[k], n)]
            total = np.concatenate([[0], np.cumsum(equal)])
            start, windows = np.cumsum(n) - n, n - need + 1
            at = spread(start, windows)
            most = np.maximum.reduceat(total[at + np.repeat(need, windows)] - total[at], np.cumsum(windows) - windows)
            sure = most >= AGREE * need
            yield from zip(text[k][sure].tolist(), item[k][sure].tolist(), (total[start + n] - total[start])[sure].tolist())


def _find(benchmark, text_col: str, item_col: str, matched_col: str
          ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Note on every row the item that agrees in most words, if it beats the one noted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, 2 << 20):
            best = list(zip(batch.column(matched_col).to_pylist(), batch.column(item_col).to_pylist()))
            for text, item, agree in benchmark.value.leaks(split_words(batch.column(text_col))):
                name = benchmark.value.ids[item]
                if (agree, -name) > (best[text][0], -(best[text][1] or 0)):
                    best[text] = (agree, name)
            names = batch.schema.names
            columns = dict(zip(names, batch.columns))
            columns[matched_col] = pa.array([x[0] for x in best], pa.int64())
            columns[item_col] = pa.array([x[1] for x in best], pa.int64())
            yield pa.record_batch([columns[c] for c in names], names=names)

    return run


def mark_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``item_id`` and ``matched_words``: the benchmark
    item found in the text (null if none) and how many words agree.

    Words are runs of letters and digits, A-Z lower-cased; in scripts written without blanks
    every character is one. Seeds read some places of a
    passage and ignore the others. Where test and training text share a seed, they
    are laid on each other there and compared word by word: a leak has ``WINDOW``
    consecutive words (the whole item, if shorter) of which 80% agree. So replaced words
    do not hide a passage, wherever it stands in the text.

    Of several items the one with most agreeing words is named, then the smallest id.
    Null texts hold no leak. Items without an id, or of fewer than ``LEAST_WORDS`` words,
    match nothing. If ``docs`` has columns of the new names, underscores follow the new ones.
    """
    spark = docs.sparkSession
    item, matched = free_name(docs, "item_id"), free_name(docs, "matched_words")
    out = docs.withColumn(item, F.lit(None).cast("long")).withColumn(matched, F.lit(0).cast("long"))
    items = benchmark.select(F.col(item_id_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).where(
        "id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
    passes = size // BLOCK_BYTES + 1
    shared = None
    for k in range(passes if size else 0):
        block = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).orderBy("id", "text").toArrow()
        if block.num_rows:
            if shared:
                # Tasks hold one block at a time: the pass before is written and its block let go.
                out = saved(out, "leaks")
                shared.destroy()
            shared = spark.sparkContext.broadcast(Benchmark(block["id"].to_numpy(), block["text"].combine_chunks()))
            out = out.mapInArrow(_find(shared, text_col, item, matched), out.schema)
    return out


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each of ``documents``, whether it holds a passage of ``benchmark``, and of which item."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_leaks(docs, corpus_table(spark, tables_dir, "benchmark")).select(
        "doc_id", F.col("item_id").isNotNull().alias("contaminated"), "item_id", "matched_words")
