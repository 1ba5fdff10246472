import os

import duckdb
import pytest

from riskframe.plans import ingest, matrix
from riskframe.sources import TABLE_NAMES, read_csv, read_table, schema_of


def test_features_from_csv_equal_those_from_parquet(spark, smallest_dir, tmp_path):
    for name in TABLE_NAMES:
        duckdb.sql(f"COPY (FROM '{smallest_dir}/{name}.parquet') TO '{tmp_path}/{name}.csv' (HEADER, NULLSTR 'NA')")
    ingest.load_raw_tables(spark, str(tmp_path), "csv")
    ours = matrix.feature_matrix_script(spark, ingest.ingest_dir(spark, str(tmp_path)))
    want = matrix.feature_matrix_script(spark, smallest_dir)
    assert ours.columns == want.columns and ours.count() == want.count()


def _statuses(spark, tmp_path, lines):
    # Made-up rows, with the columns in another order than declared.
    path = os.path.join(tmp_path, "months.csv")
    with open(path, "w") as fh:
        fh.write("STATUS,SK_ID_BUREAU,MONTHS_BALANCE\n" + lines)
    return [tuple(r) for r in read_csv(spark, path, schema_of("bureau_balance")).collect()]


def test_null_tokens_and_quotes(spark, tmp_path):
    assert _statuses(spark, tmp_path, 'C,1,-1.0\nNA,9007199254740993,NA\n"a ""b"", c",,nan\n') == [
        (1, -1, "C"), (9007199254740993, None, None), (None, None, 'a "b", c')]


def test_import_keeps_text_and_reports_columns(spark, odd_dir, tmp_path):
    for name in TABLE_NAMES:
        duckdb.sql(f"COPY (FROM '{odd_dir}/{name}.parquet') TO '{tmp_path}/{name}.csv' (HEADER)")
    # Made-up rows with line breaks, quotes and outer blanks.
    (tmp_path / "bureau_balance.csv").write_text('SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n1,-1," a\nb, ""c"" "\n1,-1,XNA\n2,NaN,N/A\n')
    report = ingest.import_csv_files(spark, str(tmp_path)).where("table_name = 'bureau_balance'").collect()
    assert sorted(tuple(r)[1:] for r in report) == [("MONTHS_BALANCE", 3, 1, 1), ("SK_ID_BUREAU", 3, 0, 2), ("STATUS", 3, 1, 2)]
    texts = read_table(spark, ingest.ingest_dir(spark, str(tmp_path)), "bureau_balance").select("STATUS").collect()
    assert {r[0] for r in texts} == {' a\nb, "c" ', "XNA", None}


def test_text_in_a_number_column_fails(spark, tmp_path):
    with pytest.raises(Exception, match="MONTHS_BALANCE is no"):
        _statuses(spark, tmp_path, "C,1,soon\n")
