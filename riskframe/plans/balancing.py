"""A balanced training table on all model features, for learners that rare defaults mislead."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import col
from riskframe.operators.model import feature_columns
from riskframe.operators.near_points import near_points
from riskframe.operators.relational import number_rows
from riskframe.operators.smote import uniform
from riskframe.operators.split import holdout_flag
from riskframe.plans.applications import KEY, LABEL
from riskframe.plans.matrix import load_or_build_matrix, matrix_path
from riskframe.plans.matrix_exports import filled_matrix
from riskframe.plans.modelling import HOLDOUT_SEED, HOLDOUT_SHARE, SMOTE_SEED
from riskframe.session import work_dir
from riskframe.sources import write_table

ORIGINS = "row_no long, base_id long, neighbour_id long, u double, distance double"


def draw_origins(defaulters: DataFrame, n_defaulters: int, n_new: int, k: int = 5, seed: int = SMOTE_SEED) -> DataFrame:
    """Where each of ``n_new`` synthetic rows lies: a share ``u`` of the way from a random row of
    ``defaulters`` (``id``, ``v``) to one of its ``k`` nearest others.

    Every choice is a hash of the row number, so a rerun draws the same. Without two
    defaulters, or with nothing to add, there are no rows."""
    spark = defaulters.sparkSession
    if n_defaulters < 2 or n_new <= 0:
        return spark.createDataFrame([], ORIGINS)
    numbered = number_rows(defaulters.select("id"), [F.col("id").asc()], "base_no")
    bases = numbered.join(near_points(defaulters, n_defaulters, k), "id")
    row = F.col("row_no")
    draws = spark.range(1, n_new + 1).withColumnRenamed("id", "row_no").select(
        "row_no", (F.least(F.floor(uniform(seed, 1, row) * n_defaulters), F.lit(n_defaulters - 1)) + 1).alias("base_no"),
        uniform(seed, 2, row).alias("which"), uniform(seed, 3, row).alias("u"))
    chosen = F.col("near")[F.least(F.floor(F.col("which") * F.size("near")), F.size("near") - 1).cast("int")]
    return draws.join(bases, "base_no").select("row_no", F.col("id").alias("base_id"), chosen["other"].alias("neighbour_id"),
                                               "u", chosen["distance"].alias("distance"))


def between(defaulters: DataFrame, origins: DataFrame, features: Sequence[str]) -> DataFrame:
    """The features of the synthetic rows that ``origins`` describes."""
    start = defaulters.select(F.col("id").alias("base_id"), F.col("v").alias("a"))
    end = defaulters.select(F.col("id").alias("neighbour_id"), F.col("v").alias("b"))
    mixed = origins.join(start, "base_id").join(end, "neighbour_id").select(
        F.zip_with("a", "b", lambda a, b: a + F.col("u") * (b - a)).alias("v"))
    return mixed.select(*[F.col("v")[i].alias(c) for i, c in enumerate(features)])


def balanced_matrix_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the balanced table (``rows``) and the origins of its synthetic rows are written."""
    return matrix_path(spark, tables_dir, "script") + "-balanced"


def balanced_training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add synthetic defaulters to the training applicants until both classes are equally large.

    Each lies between a defaulter and one of its five nearest defaulting neighbours over
    all features of the default matrix, gaps filled. The balanced table is written under
    ``balanced_matrix_path``; synthetic rows have no applicant number there. Validation
    applicants are left out of it, so they can't leak into training. Returns one row per
    synthetic defaulter: the two applicants, how far it lies between them and their distance."""
    work_dir(spark)
    filled, _ = filled_matrix(load_or_build_matrix(spark, tables_dir, "script"))
    features = feature_columns(filled, (KEY, LABEL))
    training = holdout_flag(filled.where(col(LABEL).isin(0, 1)), KEY, HOLDOUT_SHARE, HOLDOUT_SEED).where("not is_valid")
    sizes = {r[0]: r[1] for r in training.groupBy(col(LABEL)).count().collect()}
    defaulters = training.where(col(LABEL) == 1).select(
        col(KEY).cast("long").alias("id"), F.array(*[col(c).cast("double") for c in features]).alias("v")).checkpoint()
    path = balanced_matrix_path(spark, tables_dir)
    n_defaulters = sizes.get(1, 0)
    write_table(draw_origins(defaulters, n_defaulters, sizes.get(0, 0) - n_defaulters), f"{path}/origins")
    origins = spark.read.parquet(f"{path}/origins")
    real = training.select(KEY, LABEL, *[col(c).cast("double").alias(c) for c in features])
    made = between(defaulters, origins, features).select(
        F.lit(None).cast(real.schema[KEY].dataType).alias(KEY), F.lit(1).cast(real.schema[LABEL].dataType).alias(LABEL),
        *[col(c) for c in features])
    write_table(real.union(made), f"{path}/rows")
    return origins
