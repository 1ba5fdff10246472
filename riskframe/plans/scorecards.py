"""What credit teams read before they trust a model: value bands with their default rates, and
risk groups as a small tree of rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import col
from riskframe.operators.model import feature_columns
from riskframe.operators.relational import running_totals
from riskframe.operators.risk_tree import TreeLimits, grow_tree
from riskframe.plans.applications import KEY, LABEL
from riskframe.plans.matrix import load_or_build_matrix
from riskframe.plans.modelling import TEST_MARKER

DECIMALS = 6


def _training_features(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """Training rows of the default feature matrix, features rounded so that sums taken in another
    order give the same values."""
    matrix = load_or_build_matrix(spark, tables_dir, "script").where(col(LABEL) != F.lit(TEST_MARKER))
    names = feature_columns(matrix, (KEY, LABEL))
    return matrix.select(LABEL, *[F.round(col(c).cast("double"), DECIMALS).alias(c) for c in names]), names


def default_risk_tree(spark: SparkSession, tables_dir: str, limits: TreeLimits = TreeLimits()) -> DataFrame:
    """At most 35 risk groups of training applicants as a tree of rules, under the default
    learner's leaf limit and penalties; one row per node."""
    rows, names = _training_features(spark, tables_dir)
    return grow_tree(rows, LABEL, names, limits)


def value_bands(df: DataFrame, label: str, features: list[str], bands: int = 10) -> DataFrame:
    """Default rate and weight of evidence per value band of every feature.

    A value that ``c`` of a feature's ``m`` non-null values don't exceed is in band
    ``ceil(bands * c / m)``, so bands hold about as many rows each and equal values stay
    together. Nulls are band 0. The weight of evidence is the log of a band's share of all
    non-defaults over its share of all defaults, half a row added to each; it and the
    information value are null if there is only one class."""
    good, bad = df.agg(F.count_if(col(label) == 0), F.count_if(col(label) == 1)).collect()[0]
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), col(c).cast("double").alias("value")) for c in features])
    counts = df.select(col(label).alias("label"), F.inline(pairs)).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("defaults"))
    known = running_totals(counts.where("value is not null"), "feature", "value", ["n"])
    rows = known.join(F.broadcast(known.groupBy("feature").agg(F.sum("n").alias("m"))), "feature")
    up_to = F.col("n_before") + F.col("n")
    banded = rows.select("feature", F.ceil(bands * up_to / F.col("m")).cast("int").alias("bin"), "value", "n", "defaults").union(
        counts.where("value is null").select("feature", F.lit(0), "value", "n", "defaults"))
    per_band = banded.groupBy("feature", "bin").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                                    F.sum("n").alias("n"), F.sum("defaults").alias("defaults"))
    none = F.lit(None).cast("double")
    g = (F.col("n") - F.col("defaults") + 0.5) / good if good and bad else none
    d = (F.col("defaults") + 0.5) / bad if good and bad else none
    told = per_band.withColumn("woe", F.log(g / d)).withColumn("part", (g - d) * F.col("woe"))
    value = told.groupBy("feature").agg(F.sum("part").alias("information_value"))
    return told.drop("part").join(F.broadcast(value), "feature")


def scorecard_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten value bands of every feature of the default matrix, over training applicants."""
    rows, names = _training_features(spark, tables_dir)
    return value_bands(rows, LABEL, names)
