"""Document lengths from flat token files that have no index."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.files import open_store
from riskframe.llm.shared import saved


def _scan(end_id: int, dtype: str, block_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The positions of the end id in each block of a file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, at = open_store(row["path"])
                with store.open_input_file(at) as f:
                    f.seek(row["at"])
                    ids = np.frombuffer(f.read(min(block_bytes, row["length"] - row["at"])), dtype=dtype)
                ends = np.flatnonzero(ids == end_id) + row["at"] // np.dtype(dtype).itemsize
                yield pa.record_batch({"path": pa.array([row["path"]]), "at": pa.array([row["at"]], pa.int64()),
                                       "ends": pa.array([ends], pa.list_(pa.int64()))})

    return run


def count_document_tokens(spark: SparkSession, folder: str, end_id: int, dtype: str = "<u2",
                          block_bytes: int = 16 << 20) -> DataFrame:
    """The length of every document in a folder's ``*.tokens`` files of plain token ids.

    Returns ``(path, position, start, n_tokens)``: the document's number in its file from
    0, its first token's place in the file and its tokens without the end id. Ids after
    a file's last end id are one more document. An empty file or folder has none.

    Files are scanned in blocks of ``block_bytes``, however large they are. Each block
    yields the places of its end ids; a prefix scan over the blocks' last places and counts
    then tells every block where its first document began.
    """
    width = np.dtype(dtype).itemsize
    if block_bytes % width:
        raise ValueError("block_bytes must be a multiple of the id's width")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder)
             .select("path", "length").where("length > 0"))
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1,
                                                                 F.lit(block_bytes).cast("long"))).alias("at"))
    found = saved(blocks.repartition(max(1, blocks.count())).mapInArrow(
        _scan(end_id, dtype, block_bytes), "path string, at long, ends array<long>"), "token-ends")
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("path", "at", F.size("ends").alias("n"), F.get("ends", F.size("ends") - 1).alias("last"))
    carried = summary.select("path", "at", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
                             F.coalesce(F.last("last", ignorenulls=True).over(before), F.lit(-1)).alias("previous"))
    whole = found.join(carried, ["path", "at"]).select("path", "earlier", "previous", "ends", F.posexplode("ends")).select(
        "path", (F.col("earlier") + F.col("pos")).alias("position"),
        (F.coalesce(F.get("ends", F.col("pos") - 1), "previous") + 1).alias("start"), F.col("col").alias("end"))
    rest = files.join(summary.groupBy("path").agg(F.sum("n").alias("position"), F.coalesce(
        F.max("last") + 1, F.lit(0)).alias("start")), "path").select(
        "path", "position", "start", F.expr(f"length div {width}").alias("end")).where("start < end")
    return whole.unionByName(rest).select("path", "position", "start", (F.col("end") - F.col("start")).alias("n_tokens"))
