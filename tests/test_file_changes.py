"""Totals over files that are added, replaced, renamed, withdrawn and half written."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskframe.plans.matrix import load_or_build_matrix, matrix_path
from riskframe.sources import read_table, schema_of
from riskframe.streaming import rollups as r


def plain_totals(spark, source):
    rows = spark.read.schema(schema_of("installments_payments")).parquet(str(source)).where("SK_ID_CURR is not null")
    return {x[0]: (x[1], x[2] or 0, x[3] or 0) for x in rows.groupBy("SK_ID_CURR").agg(
        F.count(F.lit(1)), F.sum("AMT_INSTALMENT"), F.sum("AMT_PAYMENT")).collect()}


def assert_totals(df, want):
    got = {x["SK_ID_CURR"]: (x["n_rows"], x["instal_AMT_INSTALMENT_sum"], x["instal_AMT_PAYMENT_sum"]) for x in df.collect()}
    assert got.keys() == want.keys()
    assert all(v == pytest.approx(want[k]) for k, v in got.items())


def test_totals_follow_every_change(spark, odd_dir, tmp_path):
    table = pq.read_table(os.path.join(odd_dir, "installments_payments.parquet"))
    source, out = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()
    n = table.num_rows // 4
    for i in range(3):
        pq.write_table(table.slice(i * n, n), source / f"part {i}+%.parquet")
    assert_totals(r.payment_totals(spark, str(source), out), plain_totals(spark, source))
    first = set(os.listdir(out))
    pq.write_table(table.slice(3 * n), source / "new.parquet")                # added
    pq.write_table(table.slice(0, 7), source / "part 0+%.parquet")            # replaced
    os.rename(source / "part 1+%.parquet", source / "moved.parquet")           # renamed
    os.remove(source / "part 2+%.parquet")                                     # withdrawn
    assert_totals(r.payment_totals(spark, str(source), out), plain_totals(spark, source))
    (made,) = set(os.listdir(out)) - first
    added = spark.read.parquet(f"{out}/{made}")
    assert added.select("_version").distinct().count() == 3                     # the other files were not read again
    os.remove(f"{out}/{made}/_SUCCESS")                                        # as if that run had been stopped
    assert_totals(r.payment_totals(spark, str(source), out), plain_totals(spark, source))
    before = set(os.listdir(out))
    assert_totals(r.payment_totals(spark, str(source), out), plain_totals(spark, source))
    assert set(os.listdir(out)) == before                                      # nothing new, nothing read


def test_sums_of_a_file_are_not_gathered_in_one_task(spark, odd_dir, tmp_path):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the files were large
    try:
        got = r.payment_totals(spark, os.path.join(odd_dir, "installments_payments.parquet"), str(tmp_path / "out"))
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(SK_ID_CURR" in plan and "hashpartitioning(_version" not in plan


def test_streams_start_anew_when_files_are_rewritten_or_gone(spark, odd_dir, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    rows = read_table(spark, odd_dir, "installments_payments").repartition(3)
    for step in ("written", "written again", "one deleted", "list half written"):
        if "written" in step and "half" not in step:
            rows.write.mode("overwrite").parquet(source)
        elif step == "one deleted":
            os.remove(next(e.path for e in os.scandir(source) if e.name.endswith(".parquet")))
        else:
            latest = max(e.name for e in os.scandir(out) if e.name.startswith("state-"))
            os.remove(f"{out}/{latest}/files-0/_SUCCESS")
        assert_totals(r.instalment_totals(spark, source, out), plain_totals(spark, source))


def test_matrix_is_built_again_after_a_stopped_write(spark, smallest_dir):
    built = load_or_build_matrix(spark, smallest_dir)
    rows, path = built.count(), matrix_path(spark, smallest_dir, "script").removeprefix("file:")
    for part in ("rows", "columns"):
        for name in os.listdir(f"{path}/{part}"):
            os.remove(f"{path}/{part}/{name}")
        again = load_or_build_matrix(spark, smallest_dir)
        assert again.count() == rows and again.columns == built.columns
