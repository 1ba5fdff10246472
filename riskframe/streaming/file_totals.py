"""Totals per key over a folder whose files are added, replaced, renamed and withdrawn.

Every version of a file (its path, size and time) is summed up once, per key, and the sums are
kept. Totals are the sums of the versions present now. So a change costs reading the files
that are new, and what a file once added can be taken out again.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.functions import col
from riskframe.sources import nan_to_null, read_written

VERSION = "_version"


def _version(path: Column, size: str, time: str) -> Column:
    return F.concat_ws("|", F.regexp_replace(path, "^file:/+", "/"), F.col(size), F.unix_millis(time))


def _finished_parts(spark: SparkSession, out_dir: str) -> list[DataFrame]:
    """The sums that earlier runs wrote to the end."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out_dir)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted(str(f.getPath()) for f in store.listStatus(folder)) if store.exists(folder) else []
    return [part for path in found if (part := read_written(spark, path)) is not None]


def file_totals(spark: SparkSession, source: str, schema: StructType, key: str, sums: dict[str, Column], out_dir: str) -> DataFrame:
    """``(key, *sums)`` over all Parquet files below ``source`` as they are now.

    ``sums`` are aggregates that add up over files: sums and counts. New file versions are
    read, summed up and written to a new folder below ``out_dir``, which counts only once it
    is complete; after a stop, the next call reads the same files again and counts none
    twice. Rows without a key are left out. A key whose files are all gone has no row. The
    tables below ``out_dir`` grow by each version's keys; emptying it costs one full read."""
    now = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(source).select(
        "path", _version(F.col("path"), "length", "modificationTime").alias(VERSION))
    parts = _finished_parts(spark, out_dir)
    known = [p.select(VERSION) for p in parts]
    seen = known[0] if known else spark.createDataFrame([], f"{VERSION} string")
    for p in known[1:]:
        seen = seen.union(p)
    new = [r["path"] for r in now.join(seen.distinct(), VERSION, "left_anti").select("path").collect()]  # names of new files only
    if new:
        rows = nan_to_null(spark.read.schema(schema).parquet(*new).select("*", "_metadata.file_path", "_metadata.file_size",
                                                                          "_metadata.file_modification_time"))
        # Rows name their file as a URL, where a plus sign is a plus sign.
        path = F.url_decode(F.replace(F.col("file_path"), F.lit("+"), F.lit("%2B")))
        version = _version(path, "file_size", "file_modification_time").alias(VERSION)
        per_file = rows.groupBy(version, col(key)).agg(*[expr.alias(name) for name, expr in sums.items()])
        path = f"{out_dir}/part-{uuid4().hex}"
        per_file.write.parquet(path)
        parts.append(spark.read.parquet(path))
    if not parts:
        return spark.createDataFrame([], StructType([schema[key]])).select(key, *[F.lit(0).alias(name) for name in sums])
    every = parts[0]
    for p in parts[1:]:
        every = every.unionByName(p)
    # Only file names are sent out: shuffled by version, all sums of a file would meet in one task.
    present = every.join(F.broadcast(now.select(VERSION)), VERSION, "left_semi").where(col(key).isNotNull())
    return present.groupBy(key).agg(*[F.sum(name).alias(name) for name in sums])
