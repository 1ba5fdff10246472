"""Everything on record about one applicant, found without reading the tables whole.

Questions about a single applicant come often, and the source tables are in no useful order.
They are copied once, sorted by applicant, so that the ranges in the files' statistics leave
a few pages to read for each question.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import col
from riskframe.plans.applications import KEY
from riskframe.session import data_tag, work_path
from riskframe.sources import TABLE_NAMES, read_table, read_written, write_table


def sorted_copy(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A source table sorted by applicant, written first if there is no copy of its present files.

    Monthly statuses get their loan's applicant; those of unknown loans belong to nobody and
    are left out. An applicant with very many rows is spread over several files."""
    path = work_path(spark, "by_applicant", data_tag(spark, tables_dir), name)
    copy = read_written(spark, path)
    if copy is None:
        rows = read_table(spark, tables_dir, name)
        if KEY not in rows.columns:
            rows = rows.join(read_table(spark, tables_dir, "bureau").select("SK_ID_BUREAU", KEY), "SK_ID_BUREAU")
        spread = F.xxhash64(*[col(c) for c in rows.columns])
        write_table(rows.repartitionByRange(col(KEY), spread).sortWithinPartitions(col(KEY)), path)
        copy = spark.read.parquet(path)
    return copy


def records_of(spark: SparkSession, tables_dir: str, applicant: int) -> DataFrame:
    """``(table_name, record)``: each row about the applicant in any source table, as JSON
    without its null values. Repeated rows stay repeated; an unknown applicant has none."""
    found = []
    for name in TABLE_NAMES:
        rows = sorted_copy(spark, tables_dir, name).where(col(KEY) == F.lit(applicant))
        found.append(rows.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*[col(c) for c in rows.columns])).alias("record")))
    return reduce(DataFrame.union, found)


def applicant_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records of applicant 100003 from the eight source tables."""
    return records_of(spark, tables_dir, 100003)
