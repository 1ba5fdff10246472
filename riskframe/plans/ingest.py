"""Typed ingestion of the eight source tables with a quarantine for keyless rows."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import col
from riskframe.operators.profile import column_contents
from riskframe.session import work_path
from riskframe.sources import KEYS, TABLE_NAMES, read_declared, read_table, table_path, write_table


def ingest_dir(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the typed tables made from ``tables_dir``; every other job takes it
    as its tables folder."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "ingest", tag)


def ingest_table(spark: SparkSession, tables_dir: str, name: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write one table with its declared schema to ``out_dir``, and the rows in which an
    identifying key is NULL to ``out_dir/quarantine``. A rerun replaces both. Returns
    the numbers of rows read, kept and rejected."""
    df = read_declared(spark, tables_dir, name, fmt)
    keyless = reduce(lambda a, b: a | b, [col(k).isNull() for k in KEYS[name]])
    kept, rejected = table_path(out_dir, name), table_path(f"{out_dir}/quarantine", name)
    write_table(df.where(~keyless), kept)
    write_table(df.where(keyless), rejected)
    written = spark.read.parquet(kept).select(F.lit(True).alias("kept")).union(
        spark.read.parquet(rejected).select(F.lit(False)))
    return written.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_read"),
                       F.count_if("kept").alias("rows_kept"), F.count_if(~F.col("kept")).alias("rows_rejected"))


def load_raw_tables(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Ingest the eight tables from Parquet or CSV (declared schemas, NaN and null tokens
    as NULL, keyless rows quarantined) into :func:`ingest_dir` and report rows read,
    kept and rejected per table.

    Missing columns or types that cannot be cast fail the job before the table is written.
    """
    out_dir = ingest_dir(spark, tables_dir)
    return reduce(lambda a, b: a.unionByName(b),
                  [ingest_table(spark, tables_dir, name, out_dir, fmt) for name in TABLE_NAMES])


def import_csv_files(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Write the eight CSV tables of a folder as typed tables into :func:`ingest_dir`, all rows
    kept, and report rows, missing and distinct values per column.

    Missing columns and text that is no value of its column's type fail the job. A rerun
    replaces the tables. Text may hold line breaks, so a CSV file is read by one task: large
    tables should come as folders of many files.
    """
    out_dir = ingest_dir(spark, csv_dir)
    for name in TABLE_NAMES:
        write_table(read_declared(spark, csv_dir, name, "csv"), table_path(out_dir, name))
    return reduce(lambda a, b: a.unionByName(b),
                  [column_contents(read_table(spark, out_dir, name), name) for name in TABLE_NAMES])


def _load_raw_tables_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        missing = " OR ".join(f"{k} IS NULL" for k in KEYS[name])
        parts.append(f"SELECT '{name}' AS table_name, COUNT(*) AS rows_read, "
                     f"COUNT(*) FILTER (WHERE NOT ({missing})) AS rows_kept, "
                     f"COUNT(*) FILTER (WHERE {missing}) AS rows_rejected FROM {name}")
    return "\nUNION ALL\n".join(parts)


LOAD_RAW_TABLES_SQL = _load_raw_tables_sql()
