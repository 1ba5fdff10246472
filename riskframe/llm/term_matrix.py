"""A sparse document-term matrix of a corpus.

Every word has one number in the whole corpus. The number is the word's hash, so tasks
agree on it without asking each other. A dictionary of all words is built first; it finds the
few that share a hash, and these are numbered by a longer one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.shared import saved
from riskframe.llm.words import hash_spans, slices, text_bytes

# Text whose words are numbered at a time.
SHARD_BYTES = 8 << 20


def _coded_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """All words of a batch and the text that each belongs to."""
    # Arrow splits at the six ASCII white-space characters and leaves empty words at the ends.
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    row, word = pc.list_parent_indices(split), pc.list_flatten(split)
    real = pc.not_equal(word, "")
    return row.filter(real).to_numpy().astype(np.int64), word.filter(real).dictionary_encode()


def _hashes(words: pa.Array, bits: int) -> np.ndarray:
    data, bounds = text_bytes(words)
    return (hash_spans(data, bounds[:-1], bounds[1:]) >> np.uint64(64 - bits)).view(np.int64)


def _vocabulary(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The distinct words of each stretch of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SHARD_BYTES):
            words = _coded_words(batch.column("text"))[1].dictionary
            yield pa.record_batch({"term": pa.array(_hashes(words, bits)), "word": words})

    return run


def _shards(bits: int, shared: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each stretch of text as a matrix in compressed sparse rows: where every document's entries
    begin, their terms and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SHARD_BYTES):
            row, coded = _coded_words(batch.column("text"))
            term = _hashes(coded.dictionary, bits).copy()
            for i in np.flatnonzero(np.isin(term, shared)).tolist():
                term[i] = int.from_bytes(hashlib.sha256(coded.dictionary[i].as_py().encode()).digest()[:8], "big", signed=True)
            size = max(len(term), 1)
            cells, times = np.unique(row * size + coded.indices.to_numpy(), return_counts=True)
            first = pa.array(np.searchsorted(cells, np.arange(batch.num_rows + 1) * size).astype(np.int32))
            yield pa.record_batch({
                "doc": batch.column("doc"),
                "terms": pa.ListArray.from_arrays(first, pa.array(term[cells % size] if len(term) else term)),
                "times": pa.ListArray.from_arrays(first, pa.array(times.astype(np.int32)))})

    return run


def term_matrix(docs: DataFrame, text_col: str = "text", hash_bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """The matrix of a corpus and its dictionary ``(term, word)``.

    Words are the longest runs without ASCII white space; case counts. The matrix has a row per
    document, in compressed sparse form: ``doc`` (a struct of the columns of ``docs`` but for
    the text, of which there must be one), ``terms`` (the numbers of its distinct words) and
    ``times`` (how often each occurs). Tasks build it in shards of ``SHARD_BYTES`` of text.

    A null text has no words, like an empty one. Rows are told apart by nothing but
    themselves, so ids may be missing or repeated. Fewer ``hash_bits`` let more words share a
    hash; the matrix is right all the same.
    """
    text = F.col(text_col).alias("text")
    found = saved(docs.select(text).mapInArrow(_vocabulary(hash_bits), "term long, word string").distinct(), "words")
    # With 64 bits, a billion distinct words hold less than one such pair on average.
    shared = found.groupBy("term").count().where("count > 1").select("term")
    numbers = np.array([r["term"] for r in shared.collect()], dtype=np.int64)
    longer = F.conv(F.substring(F.sha2("word", 256), 1, 16), 16, -10).cast("long")
    dictionary = found.select(F.when(F.col("term").isin(numbers.tolist()), longer).otherwise(F.col("term")).alias("term"), "word")
    rows = docs.select(F.struct(*[c for c in docs.columns if c != text_col]).alias("doc"), text)
    matrix = rows.mapInArrow(_shards(hash_bits, numbers),
                             f"doc {rows.schema['doc'].dataType.simpleString()}, terms array<long>, times array<int>")
    return matrix, dictionary
