"""Per-key roll-ups kept up to date while history rows arrive as a stream.

Rows are read with Structured Streaming from Parquet files (up to ``BATCH_BYTES`` per
micro-batch, oldest files first), aggregated per key in Spark's fault-tolerant state
store, and written with ``foreachBatch``: each micro-batch logs the new values of
the keys it changed under ``epoch=<batch id>``. When all files there are have been
read, the latest values become the stored table, one row per key. Because the sink
write for a batch id replaces that batch's folder and offsets plus state are
checkpointed, a restart after a stop replays nothing twice and loses nothing. No
watermark is set: late rows are accepted at any time (all statistics are running
sums, counts and maxima).

A file that was read and has changed or gone since cannot be taken out of running sums,
so the next run then starts with new state. Where files are often corrected or withdrawn,
``file_totals`` keeps the same totals without that.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import col, late_flag, ratio
from riskframe.session import work_path
from riskframe.sources import nan_to_null, read_written, schema_of, table_path, write_table
from riskframe.streaming.file_totals import file_totals

EPOCH = "epoch"
# Every micro-batch reports on all partitions of the state, so small files are taken together.
BATCH_BYTES = 1 << 30


def _change_writer(log: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/{EPOCH}={batch_id}")
    return write


def _exists(spark: SparkSession, path: str) -> bool:
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def fitting_state(spark: SparkSession, source: str, out_dir: str) -> str:
    """The folder below ``out_dir`` whose state was built from files as they are now.

    Each state folder lists the files it has read with their sizes and times. New files
    join the list; once a listed file has changed or is missing, or the writing of a list was
    stopped, a new folder is begun."""
    now = (spark.read.format("binaryFile").load(source)
           .select("path", F.struct("length", "modificationTime").alias("version")))
    number = 0
    while True:
        state = f"{out_dir}/state-{number}"
        lists = [read_written(spark, f"{state}/files-{k}") for k in (0, 1)]
        if not _exists(spark, state):
            now.write.parquet(f"{state}/files-0")
            return state
        seen = reduce(DataFrame.unionByName, [f for f in lists if f is not None], now.limit(0))
        if lists[0] is not None and seen.join(now, ["path", "version"], "left_anti").isEmpty():
            now.join(seen, "path", "left_anti").write.mode("append").parquet(f"{state}/files-1")
            return state
        number += 1


def latest_rows(spark: SparkSession, changes: str, key: str) -> DataFrame:
    """The latest row of every key across the epochs written so far."""
    log = spark.read.parquet(changes)
    values = [c for c in log.columns if c not in (key, EPOCH)]
    latest = log.groupBy(key).agg(F.max_by(F.struct(*[col(c) for c in values]), F.col(EPOCH)).alias("_v"))
    return latest.select(key, *[F.col("_v")[c].alias(c) for c in values])


def run_rollup(spark: SparkSession, source: str, schema, key: str, aggs: Sequence[Column],
               finish: Sequence[Column], out_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream ``source`` to completion (all files available now) into the keyed table
    under ``out_dir`` and return that table.

    ``aggs`` are running aggregates per key; ``finish`` are the output columns
    computed from them. Calling again resumes from the checkpoint.
    """
    state = fitting_state(spark, source, out_dir)
    stream = (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
              .parquet(source))
    stream = nan_to_null(stream)
    rolled = stream.where(col(key).isNotNull()).groupBy(key).agg(*aggs).select(key, *finish)
    query = (rolled.writeStream.outputMode("update")
             .option("checkpointLocation", f"{state}/checkpoint")
             .foreachBatch(_change_writer(f"{state}/changes"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    write_table(latest_rows(spark, f"{state}/changes", key), f"{out_dir}/table")
    return spark.read.parquet(f"{out_dir}/table")


def stream_source(tables_dir: str, name: str) -> str:
    """The table's path as an exact-match glob: a streaming file source lists a
    directory or a pattern, so a single-file table is named by a pattern that
    matches only itself (a directory table matches as a whole)."""
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder of a stream's state and table, by the path that it reads."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "streams", f"{name}-{tag}")


# --------------------------------------------------------------------------- roll-ups

def payment_totals(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Instalment totals per applicant over payment files that come, change and go: rows, sums due
    and paid, and paid over due. ``out_dir`` keeps what each file added."""
    totals = file_totals(spark, source, schema_of("installments_payments"), "SK_ID_CURR", {
        "n_rows": F.count(F.lit(1)),
        "instal_AMT_INSTALMENT_sum": F.coalesce(F.sum("AMT_INSTALMENT"), F.lit(0.0)),
        "instal_AMT_PAYMENT_sum": F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0))}, out_dir)
    return totals.withColumn("inatal_PAYMENT_Ratio", ratio("instal_AMT_PAYMENT_sum", "instal_AMT_INSTALMENT_sum"))


def instalment_totals(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Per applicant: payment rows, total due, total paid and paid over due."""
    aggs = [F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.sum("AMT_INSTALMENT"), F.lit(0.0)).alias("instal_AMT_INSTALMENT_sum"),
            F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("instal_AMT_PAYMENT_sum")]
    finish = [F.col("n_rows"), F.col("instal_AMT_INSTALMENT_sum"), F.col("instal_AMT_PAYMENT_sum"),
              ratio("instal_AMT_PAYMENT_sum", "instal_AMT_INSTALMENT_sum").alias("inatal_PAYMENT_Ratio")]
    return run_rollup(spark, source, schema_of("installments_payments"), "SK_ID_CURR", aggs, finish, out_dir)


def loan_month_counts(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Per bureau loan: months reported, months late and their share."""
    aggs = [F.count(F.lit(1)).alias("tot_count"),
            F.sum(late_flag("STATUS")).cast("long").alias("late_count")]
    finish = [F.col("tot_count"), F.col("late_count"),
              (F.col("late_count") / F.col("tot_count")).alias("late_ratio")]
    return run_rollup(spark, source, schema_of("bureau_balance"), "SK_ID_BUREAU", aggs, finish, out_dir)


def cash_loan_maxima(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Per applicant: cash-loan monthly rows, latest month and worst days past due."""
    aggs = [F.count(F.lit(1)).alias("n_rows"),
            F.max(col("MONTHS_BALANCE").cast("double")).alias("POS_MONTHS_BALANCE_max"),
            F.max(col("SK_DPD").cast("double")).alias("POS_SK_DPD_max"),
            F.max(col("SK_DPD_DEF").cast("double")).alias("POS_SK_DPD_DEF_max")]
    finish = [F.col(c) for c in ("n_rows", "POS_MONTHS_BALANCE_max", "POS_SK_DPD_max", "POS_SK_DPD_DEF_max")]
    return run_rollup(spark, source, schema_of("pos_cash_balance"), "SK_ID_CURR", aggs, finish, out_dir)


# --------------------------------------------------------------------------- jobs

def installment_rollup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instalment totals per applicant maintained from payment rows read as a stream."""
    source = stream_source(tables_dir, "installments_payments")
    return instalment_totals(spark, source, stream_dir(spark, "installment_rollup", source))


def bureau_balance_late_ratio_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-loan month counts and late share maintained from monthly statuses read as a stream."""
    source = stream_source(tables_dir, "bureau_balance")
    return loan_month_counts(spark, source, stream_dir(spark, "bureau_balance_late_ratio", source))


def pos_cash_rollup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest month and worst days past due per applicant maintained from cash-loan
    monthly balances read as a stream."""
    source = stream_source(tables_dir, "pos_cash_balance")
    return cash_loan_maxima(spark, source, stream_dir(spark, "pos_cash_rollup", source))


INSTALLMENT_ROLLUP_STREAM_SQL = """
SELECT SK_ID_CURR, COUNT(*) AS n_rows,
       COALESCE(SUM(AMT_INSTALMENT), 0) AS instal_AMT_INSTALMENT_sum,
       COALESCE(SUM(AMT_PAYMENT), 0) AS instal_AMT_PAYMENT_sum,
       COALESCE(SUM(AMT_PAYMENT), 0) / NULLIF(COALESCE(SUM(AMT_INSTALMENT), 0), 0) AS inatal_PAYMENT_Ratio
FROM installments_payments GROUP BY SK_ID_CURR
"""

BUREAU_BALANCE_LATE_RATIO_STREAM_SQL = """
SELECT SK_ID_BUREAU,
       COUNT(*) AS tot_count,
       CAST(SUM(CASE WHEN STATUS IN ('C', '0', 'X') THEN 0 ELSE 1 END) AS BIGINT) AS late_count,
       SUM(CASE WHEN STATUS IN ('C', '0', 'X') THEN 0 ELSE 1 END) * 1.0 / COUNT(*) AS late_ratio
FROM bureau_balance
GROUP BY SK_ID_BUREAU
"""

POS_CASH_ROLLUP_STREAM_SQL = """
SELECT SK_ID_CURR, COUNT(*) AS n_rows,
       CAST(MAX(MONTHS_BALANCE) AS DOUBLE) AS POS_MONTHS_BALANCE_max,
       CAST(MAX(SK_DPD) AS DOUBLE) AS POS_SK_DPD_max,
       CAST(MAX(SK_DPD_DEF) AS DOUBLE) AS POS_SK_DPD_DEF_max
FROM pos_cash_balance GROUP BY SK_ID_CURR
"""
