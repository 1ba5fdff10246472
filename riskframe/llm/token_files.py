"""Token-id files with one compressed frame per document.

A folder holds ``dictionary``, a zstandard dictionary trained on token ids, and
``tokens-*.bin`` files: the frames back to back, then an index with each document's
id, frame offset and token count, then a trailer that locates the index and names the
dictionary by its SHA-256. One document is read with two small reads, and short
documents compress well because all share the dictionary.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.encode import encoder
from riskframe.llm.files import new_file, open_store
from riskframe.llm.shared import corpus_table, saved
from riskframe.llm.words import slices
from riskframe.session import work_path

MAGIC = b"TOKFRM01"
TRAILER = np.dtype([("index_at", "<u8"), ("documents", "<u8"), ("dictionary", "V32"), ("magic", "V8")])
INDEX = np.dtype([("id", "<i8"), ("frame_at", "<u8"), ("tokens", "<u8")])
# The dictionary is trained on the ids of about this many documents, of those of at most
# SAMPLE_CHARS, picked by hash; what it is fitted to changes file sizes only.
SAMPLE_DOCS, SAMPLE_CHARS, DICTIONARY_BYTES = 1000, 16_384, 65_536
READ_BYTES = 8 << 20
# Stands in the index for a document without an id.
NO_ID = -2**63


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's JSON; by default the byte-level BPE of 50,257 ids in the folder
    that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def train_dictionary(texts: DataFrame, tokenizer: str) -> bytes:
    """A dictionary fitted to the ids of a bounded sample, or none if it is too small."""
    every = texts.count() // SAMPLE_DOCS + 1
    sample = (texts.where((F.pmod(F.xxhash64("id", "text"), F.lit(every)) == 0) & (F.length("text") <= SAMPLE_CHARS))
              .select("text").limit(2 * SAMPLE_DOCS).collect())
    ids, first = encoder(tokenizer).encode(pa.array([r["text"] for r in sample], pa.string()))
    parts = [ids[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
    if sum(map(len, parts)) < 20 * DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()


def _writer(folder: str, tokenizer, dictionary: bytes, end_id: int
            ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encode, compress and write one partition as one file; returns a row about it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{part:06d}.bin"
        packer = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        index, at = [], 0
        with new_file(path) as out:
            for batch in slices(batches, "text", 2 << 20):
                ids, first = encoder(tokenizer.value).encode(batch.column("text"))
                rows = np.zeros(batch.num_rows, dtype=INDEX)
                rows["id"] = batch.column("id").fill_null(NO_ID).to_numpy()
                rows["tokens"] = np.diff(first) + 1
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    frame = packer.compress(np.append(ids[a:b], np.uint32(end_id)).tobytes())
                    rows["frame_at"][i] = at
                    at += out.write(frame)
                index.append(rows)
            rows = np.concatenate(index) if index else np.zeros(0, dtype=INDEX)
            out.write(rows.tobytes())
            trailer = np.zeros(1, dtype=TRAILER)
            trailer["index_at"], trailer["documents"] = at, len(rows)
            trailer["dictionary"], trailer["magic"] = np.void(hashlib.sha256(dictionary).digest()), np.void(MAGIC)
            out.write(trailer.tobytes())
        yield pa.record_batch({"part": pa.array([part], pa.int64()), "path": pa.array([path]),
                               "tokens": pa.array([int(rows["tokens"].sum())], pa.int64())})

    return run


def write_token_files(docs: DataFrame, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of all texts in ascending id order and list the files:
    ``(part, path, tokens, start)``, ``start`` being the tokens in all files before.

    ``end_id`` closes every document, so a null or empty text is that id alone. Rows that
    repeat an id follow each other in text order; those without an id come first.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    dictionary = train_dictionary(texts, tokenizer)
    with new_file(f"{folder}/dictionary") as out:
        out.write(dictionary)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    files = saved(ordered.mapInArrow(_writer(folder, shared, dictionary, end_id), "part long, path string, tokens long"),
                  "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)).cast("long"))


class TokenFile:
    """Reads documents of one file by position, checking its dictionary."""

    def __init__(self, path: str):
        store, at = open_store(path)
        self.file = store.open_input_file(at)
        self.file.seek(self.file.size() - TRAILER.itemsize)
        trailer = np.frombuffer(self.file.read(), dtype=TRAILER)[0]
        with store.open_input_file(f"{at.rpartition('/')[0]}/dictionary") as f:
            dictionary = f.read()
        if trailer["magic"].tobytes() != MAGIC or trailer["dictionary"].tobytes() != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} is not a token file of this folder's dictionary")
        self.index_at = int(trailer["index_at"])
        self.file.seek(self.index_at)
        self.index = np.frombuffer(self.file.read(int(trailer["documents"]) * INDEX.itemsize), dtype=INDEX)
        self.unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def documents(self, first: int, last: int) -> Iterator[np.ndarray]:
        """The ids of documents ``first`` to ``last - 1`` (positions in the file)."""
        at = np.append(self.index["frame_at"], self.index_at)[first:last + 1].astype(np.int64).tolist()
        self.file.seek(at[0])
        data = self.file.read(at[-1] - at[0])
        for a, b in zip(at[:-1], at[1:]):
            yield np.frombuffer(self.unpacker.decompress(data[a - at[0]:b - at[0]]), dtype="<u4")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document of the listed files: id, first token's position, length and checksum."""
    for batch in batches:
        for row in batch.to_pylist():
            file = TokenFile(row["path"])
            starts = row["start"] + np.cumsum(file.index["tokens"].astype(np.int64)) - file.index["tokens"].astype(np.int64)
            at = 0
            while at < len(file.index):
                to = max(at + 1, int(np.searchsorted(file.index["frame_at"], file.index["frame_at"][at] + READ_BYTES)))
                ids = list(file.documents(at, to))
                yield pa.record_batch({
                    "doc_id": pa.array(file.index["id"][at:to], mask=file.index["id"][at:to] == NO_ID), "start": pa.array(starts[at:to]),
                    "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64())})
                at = to


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in listed token files,
    from the decompressed ids; one task per file."""
    files = files.select("part", "path", "start")
    return files.repartition(max(1, files.count())).mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the tokens of ``documents``, each closed by id 2, and read the files back."""
    folder = work_path(spark, "corpus", f"tokens-{uuid4().hex}")
    return read_token_files(write_token_files(corpus_table(spark, tables_dir, "documents"), folder, end_id=2))
