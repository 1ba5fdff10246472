"""Records of one applicant, and indicators by position."""

import json

import pytest
from pyspark.sql import functions as F

from riskframe.operators.indicators import number_values, set_positions
from riskframe.plans import applicant_records as a
from riskframe.plans.applications import application_indicators, indicator_values_path
from riskframe.sources import TABLE_NAMES, read_table


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_records_are_complete(spark, request, which):
    tables = request.getfixturevalue(which)
    busiest = read_table(spark, tables, "bureau").groupBy("SK_ID_CURR").count().orderBy(F.desc("count"), "SK_ID_CURR").first()[0]
    got = sorted((r.table_name, json.loads(r.record)["SK_ID_CURR"]) for r in a.records_of(spark, tables, busiest).collect())
    loans = read_table(spark, tables, "bureau").where(F.col("SK_ID_CURR") == busiest).select("SK_ID_BUREAU")
    want = []
    for name in TABLE_NAMES:
        rows = read_table(spark, tables, name)
        mine = rows.where(F.col("SK_ID_CURR") == busiest) if "SK_ID_CURR" in rows.columns else rows.join(loans, "SK_ID_BUREAU")
        want += [(name, busiest)] * mine.count()
    assert got == sorted(want) and len({n for n, _ in got}) > 2
    assert a.records_of(spark, tables, -5).collect() == []


def test_an_applicant_lies_in_few_files(spark, sf_dir):
    copy = a.sorted_copy(spark, sf_dir, "installments_payments")
    files = copy.select("SK_ID_CURR", F.input_file_name().alias("file")).distinct().groupBy("SK_ID_CURR").count()
    assert files.agg(F.max("count")).first()[0] <= 2
    plan = copy.where("SK_ID_CURR = 100003")._jdf.queryExecution().toString()
    assert "EqualTo(SK_ID_CURR,100003)" in plan


def test_positions_of_any_value(spark):
    rows = [(i, f"v{i % 4000}", None if i % 3 else "x") for i in range(9000)] + [(9000, None, None)]
    df = spark.createDataFrame(rows, "k int, b string, a string").repartition(5)
    values = number_values(df, ["b", "a"])
    listed = {(r.column_name, r.value): (r.position, r.n) for r in values.collect()}
    order = sorted({("a", "x"), *(("b", f"v{i}") for i in range(4000))})
    assert {k: p for k, (p, _) in listed.items()} == {v: i for i, v in enumerate(order)} and listed["a", "x"][1] == 3000
    got = {r.k: r.positions for r in set_positions(df, "k", ["b", "a"], values).collect()}
    assert got == {k: sorted(listed[c, v][0] for c, v in (("b", b), ("a", x)) if v is not None) for k, b, x in rows}
    unseen = spark.createDataFrame([(1, "new", "x")], "k int, b string, a string")
    assert set_positions(unseen, "k", ["b", "a"], values).first().positions == [0]


def test_application_indicators_can_be_named(spark, smallest_dir):
    rows = application_indicators(spark, smallest_dir).collect()
    names = {r.position: (r.column_name, r.value) for r in spark.read.parquet(indicator_values_path(spark, smallest_dir)).collect()}
    train = {r.SK_ID_CURR: r for r in read_table(spark, smallest_dir, "application_train").collect()}
    checked = 0
    for r in rows:
        for c, v in (names[p] for p in r.positions):
            if r.SK_ID_CURR in train and c in ("NAME_INCOME_TYPE", "ORGANIZATION_TYPE"):
                assert train[r.SK_ID_CURR][c] == v
                checked += 1
    assert checked and len(rows) == len({r.SK_ID_CURR for r in rows})
