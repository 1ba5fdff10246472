import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DoubleType, StructField, StructType

from oracle import assert_matches_sql, duckdb_frame
from riskframe.plans import ingest
from riskframe.streaming import rollups as r

ORACLES = [
    (r.installment_rollup_stream, r.INSTALLMENT_ROLLUP_STREAM_SQL, ["SK_ID_CURR"]),
    (r.bureau_balance_late_ratio_stream, r.BUREAU_BALANCE_LATE_RATIO_STREAM_SQL, ["SK_ID_BUREAU"]),
    (r.pos_cash_rollup_stream, r.POS_CASH_ROLLUP_STREAM_SQL, ["SK_ID_CURR"]),
]


@pytest.mark.parametrize("job,sql,key", ORACLES, ids=[o[0].__name__ for o in ORACLES])
def test_stream_final_state_matches_batch(spark, odd_dir, job, sql, key):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, key, rel=1e-8, abs_=1e-6)
    # Running again resumes from the checkpoint: nothing is counted twice.
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, key, rel=1e-8, abs_=1e-6)


def test_restart_between_files_neither_loses_nor_double_counts(spark, odd_dir):
    table = pq.read_table(os.path.join(odd_dir, "installments_payments.parquet"))
    n = table.num_rows
    chunks = [table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    for i, chunk in enumerate(chunks[:2]):
        pq.write_table(chunk, os.path.join(src, f"part-{i}.parquet"))
    first = r.instalment_totals(spark, src, out)
    assert first.agg({"n_rows": "sum"}).collect()[0][0] == chunks[0].num_rows + chunks[1].num_rows
    for i, chunk in enumerate(chunks[2:], start=2):
        pq.write_table(chunk, os.path.join(src, f"part-{i}.parquet"))
    final = r.instalment_totals(spark, src, out)
    assert_matches_sql(final, r.INSTALLMENT_ROLLUP_STREAM_SQL, odd_dir, ["SK_ID_CURR"], rel=1e-8, abs_=1e-6)
    stored = spark.read.parquet(f"{out}/table")
    assert stored.count() == stored.select("SK_ID_CURR").distinct().count()
    # A file that was already read is replaced: the old rows no longer count.
    pq.write_table(chunks[0].slice(0, 5), os.path.join(src, "part-0.parquet"))
    replaced = r.instalment_totals(spark, src, out).agg({"n_rows": "sum"}).collect()[0][0]
    kept = [chunks[0].slice(0, 5), *chunks[1:]]
    assert replaced == sum(c.num_rows - c["SK_ID_CURR"].null_count for c in kept)


def test_small_files_share_a_batch(spark, tmp_path):
    rows = spark.createDataFrame([(i % 3, 5, 5.0, 4.0) for i in range(12)],
                                 "SK_ID_CURR long, SK_ID_PREV long, AMT_INSTALMENT double, AMT_PAYMENT double")
    rows.repartition(4).write.parquet(f"{tmp_path}/source")
    got = r.instalment_totals(spark, f"{tmp_path}/source", f"{tmp_path}/out").collect()
    assert sorted((x["SK_ID_CURR"], x["n_rows"]) for x in got) == [(0, 4), (1, 4), (2, 4)]
    assert os.listdir(f"{tmp_path}/out/state-0/changes") == ["epoch=0"]
    months = spark.createDataFrame([(i % 3, -i, "1" if i < 3 else "C") for i in range(12)], "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string")
    months.repartition(4).write.parquet(f"{tmp_path}/months")
    got = r.loan_month_counts(spark, f"{tmp_path}/months", f"{tmp_path}/loans").collect()
    assert sorted((x["SK_ID_BUREAU"], x["tot_count"], x["late_count"]) for x in got) == [(0, 4, 1), (1, 4, 1), (2, 4, 1)]
    assert os.listdir(f"{tmp_path}/loans/state-0/changes") == ["epoch=0"]
    balances = spark.createDataFrame([(i % 3, -i, i, 0) for i in range(12)], "SK_ID_CURR long, MONTHS_BALANCE long, SK_DPD long, SK_DPD_DEF long")
    balances.repartition(4).write.parquet(f"{tmp_path}/balances")
    got = r.cash_loan_maxima(spark, f"{tmp_path}/balances", f"{tmp_path}/cash").collect()
    assert sorted((x["SK_ID_CURR"], x["POS_MONTHS_BALANCE_max"], x["POS_SK_DPD_max"]) for x in got) == [(0, 0, 9), (1, -1, 10), (2, -2, 11)]
    assert os.listdir(f"{tmp_path}/cash/state-0/changes") == ["epoch=0"]


def test_load_raw_tables_counts_and_quarantine(spark, odd_dir):
    got = ingest.load_raw_tables(spark, odd_dir)
    assert_matches_sql(got, ingest.LOAD_RAW_TABLES_SQL, odd_dir, ["table_name"])
    # Rerun replaces the output instead of appending.
    again = {x["table_name"]: x["rows_read"] for x in ingest.load_raw_tables(spark, odd_dir).collect()}
    want = duckdb_frame(odd_dir, "SELECT COUNT(*) AS n FROM bureau")["n"][0]
    assert again["bureau"] == want


def test_declared_schema_rejects_missing_column(spark):
    from riskframe.sources import read_declared
    d = tempfile.mkdtemp(prefix="bad-")
    spark.createDataFrame([(1, "C")], "SK_ID_BUREAU long, STATUS string").write.parquet(
        os.path.join(d, "bureau_balance.parquet"))
    with pytest.raises(ValueError, match="missing columns"):
        read_declared(spark, d, "bureau_balance")


def test_csv_null_tokens_become_null(spark):
    from riskframe.sources import read_declared
    d = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(d, "bureau_balance.csv"), "w") as fh:
        fh.write("SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n1,0,C\n2,-1,NA\n3,-2,XNA\n,-3,nan\n")
    rows = read_declared(spark, d, "bureau_balance", "csv").collect()
    assert [x["STATUS"] for x in rows] == ["C", None, "XNA", None]
    assert rows[3]["SK_ID_BUREAU"] is None


@pytest.mark.parametrize("text", ["5d", "7f", "0x10", "1_000", "1,5", "Infinity"])
def test_csv_text_that_is_no_number_fails(spark, tmp_path, text):
    from riskframe.sources import read_csv
    (tmp_path / "t.csv").write_text(f'x\n-1.5e3\n.5\n"{text}"\n')
    with pytest.raises(Exception, match="x is no double"):
        read_csv(spark, str(tmp_path / "t.csv"), StructType([StructField("x", DoubleType())])).collect()
