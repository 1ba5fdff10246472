"""One feature row per applicant from all eight tables.

Plan: the stacked applications are cleaned, derived and one-hot encoded in
projections; each history table is rolled up per applicant in *one*
aggregate; the five blocks are attached with left joins on ``SK_ID_CURR``.
Every block leaves its aggregate hash-partitioned on the key, so the
sort-merge joins reuse that partitioning (only the applications are
shuffled once) and adaptive execution may turn small blocks into broadcasts
from their measured size. The default job then prunes sparse columns of the
matrix (one aggregate) and writes it as a table keyed by ``SK_ID_CURR``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import col
from riskframe.operators.clean import SparsePruner, fit_sparse_pruner, fit_sparse_pruners
from riskframe.operators.relational import attach
from riskframe.plans import bureau as bureau_jobs
from riskframe.plans import history
from riskframe.plans.applications import KEY, LABEL, PRESETS, application_base, stacked_applications
from riskframe.session import data_tag, work_path
from riskframe.sources import read_table, read_written, write_table


@dataclass
class FeatureMatrix:
    """The matrix and what built it."""
    frame: DataFrame
    preset: str
    one_hot: list[str]
    dropped: list[str]


def history_blocks(spark: SparkSession, tables_dir: str, preset: str,
                   pruners: dict | None = None) -> list[tuple[str, DataFrame]]:
    """The five per-applicant blocks of a preset, each unique on the key."""
    def rt(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    if preset == "script":
        frames = {name: rt(name) for name in ("bureau", "previous_application", "credit_card_balance",
                                              "pos_cash_balance", "installments_payments")}
        pruners = pruners or input_pruners(spark, tables_dir)
        return [
            ("bureau", bureau_jobs.bureau_block(frames["bureau"], rt("bureau_balance"),
                                                pruner=pruners["bureau"])),
            ("previous_application", history.previous_block(frames["previous_application"],
                                                            pruner=pruners["previous_application"])),
            ("credit_card_balance", history.card_rollup(frames["credit_card_balance"],
                                                        pruner=pruners["credit_card_balance"])),
            ("pos_cash_balance", history.pos_rollup(frames["pos_cash_balance"],
                                                    pruner=pruners["pos_cash_balance"])),
            ("installments_payments", history.instalment_rollup(frames["installments_payments"],
                                                                pruner=pruners["installments_payments"])),
        ]
    negate = preset == "notebook_f"
    pos_stats = ["mean", "max"] if preset == "notebook_f" else ["mean", "max", "sum"]
    return [
        ("bureau", bureau_jobs.bureau_listed(rt("bureau"), negate_days=negate,
                                             with_active=(preset == "notebook_n"))),
        ("previous_application", history.listed_rollup(rt("previous_application"), history.PREVIOUS_LISTED,
                                                       history.FIVE_STATS, "PRE_APP_")),
        ("credit_card_balance", history.listed_rollup(rt("credit_card_balance"), history.CARD_LISTED,
                                                      history.FIVE_STATS, "credit_")),
        ("pos_cash_balance", history.listed_rollup(rt("pos_cash_balance"), history.POS_LISTED,
                                                   pos_stats, "POS_CASH_")),
        ("installments_payments", history.listed_rollup(rt("installments_payments"),
                                                        history.INSTALMENT_LISTED,
                                                        ["max", "mean", "sum"], "instal_")),
    ]


def input_pruners(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> dict:
    """Sparse-column pruners of the default job's six inputs, fitted in one job."""
    keep = {"bureau": bureau_jobs.BLOCK_KEEP, "previous_application": history.PREVIOUS_BLOCK_KEEP,
            "application": (KEY, LABEL)}
    frames = {name: read_table(spark, tables_dir, name)
              for name in ("bureau", "previous_application", "credit_card_balance",
                           "pos_cash_balance", "installments_payments")}
    frames["application"] = stacked_applications(spark, tables_dir)
    return fit_sparse_pruners({name: (df, threshold, keep.get(name, history.ROLLUP_KEEP))
                               for name, df in frames.items()})


def build_feature_matrix(spark: SparkSession, tables_dir: str, preset: str = "script",
                         threshold: float | None = 0.5, prune_matrix: bool = True) -> FeatureMatrix:
    """Assemble the per-applicant matrix of a preset (lazy apart from small fit jobs).

    ``script`` prunes sparse inputs and, at the end, matrix columns whose null
    share is above ``threshold`` (key and label kept); the notebook presets
    prune nothing.
    """
    if preset not in PRESETS:
        raise ValueError(f"preset must be one of {PRESETS}")
    pruners = input_pruners(spark, tables_dir, threshold) if preset == "script" and threshold is not None else None
    base, one_hot = application_base(spark, tables_dir, preset, threshold if preset == "script" else None,
                                     pruner=pruners["application"] if pruners else None)
    matrix = base
    for _, block in history_blocks(spark, tables_dir, preset, pruners):
        matrix = attach(matrix, block, KEY)
    dropped: list[str] = []
    if preset == "script" and threshold is not None and prune_matrix:
        pruner = fit_sparse_pruner(matrix, threshold, keep=(KEY, LABEL))
        dropped = pruner.drop
        matrix = pruner.apply(matrix)
    return FeatureMatrix(matrix, preset, one_hot, dropped)


def matrix_path(spark: SparkSession, tables_dir: str, preset: str) -> str:
    """Where a preset's matrix is written for the tables in ``tables_dir``."""
    return work_path(spark, "feature_matrix", f"{preset}-{data_tag(spark, tables_dir)}")


def write_feature_matrix(spark: SparkSession, tables_dir: str, preset: str = "script") -> DataFrame:
    """Build the matrix, write it (replacing an earlier run) clustered by key, and
    return the written table; later jobs read it instead of recomputing.

    The joined matrix is computed and written exactly once, with all columns. The
    sparse-column fit scans that copy, and the names that stay are written beside it;
    readers select them, so the others are never read.
    """
    fm = build_feature_matrix(spark, tables_dir, preset, threshold=None if preset != "script" else 0.5,
                              prune_matrix=False)
    path = matrix_path(spark, tables_dir, preset)
    write_table(fm.frame.repartition(col(KEY)).sortWithinPartitions(col(KEY)), f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    kept = fit_sparse_pruner(rows, 0.5, keep=(KEY, LABEL)).apply(rows).columns if preset == "script" else rows.columns
    write_table(spark.createDataFrame([(kept,)], "names array<string>"), f"{path}/columns")
    return rows.select(*[col(c) for c in kept])


def load_or_build_matrix(spark: SparkSession, tables_dir: str, preset: str = "script") -> DataFrame:
    """The written matrix of a preset, built first when missing or when its write was stopped."""
    path = matrix_path(spark, tables_dir, preset)
    rows, kept = (read_written(spark, f"{path}/{part}") for part in ("rows", "columns"))
    if rows is None or kept is None:
        return write_feature_matrix(spark, tables_dir, preset)
    return rows.select(*[col(c) for c in kept.collect()[0]["names"]])


def feature_matrix_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default matrix: sparse inputs pruned, applications cleaned and encoded, five
    blocks attached, sparse matrix columns pruned; written as a keyed table."""
    return write_feature_matrix(spark, tables_dir, "script")


def feature_matrix_notebook_f(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-notebook matrix: hand-listed roll-ups (credit days negated), employment
    anomaly flag, no sparse pruning."""
    return build_feature_matrix(spark, tables_dir, "notebook_f").frame


def feature_matrix_notebook_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-notebook matrix: hand-listed roll-ups with active-loan count and share."""
    return build_feature_matrix(spark, tables_dir, "notebook_n").frame


# --------------------------------------------------------------------------- join check

class AttachError(RuntimeError):
    """A block join changed the row count or duplicated a key."""


def attach_row_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attach each default-job block to the cleaned applications and report rows
    before and after, applicants matched and keys duplicated.

    Raises :class:`AttachError` when a join changes the row count or repeats a key.
    One aggregate per block over the joined keys.
    """
    from riskframe.plans.applications import clean_frame
    base = clean_frame(stacked_applications(spark, tables_dir), "script").select(KEY)

    def rt(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    every_column = SparsePruner(1.0)  # only keys are read here, so no null shares are needed
    blocks = [
        ("bureau_summary_features", bureau_jobs.bureau_summary(rt("bureau"), rt("bureau_balance"))),
        ("previous_application_summary", history.previous_summary(rt("previous_application"))),
        ("credit_card_rollup_long", history.card_rollup(rt("credit_card_balance"), every_column)),
        ("pos_cash_features", history.pos_rollup(rt("pos_cash_balance"), every_column)),
        ("installment_features", history.instalment_rollup(rt("installments_payments"), every_column)),
    ]
    base_rows = base.count()
    rows = []
    for name, block in blocks:
        marked = block.select(KEY, F.lit(1).alias("_hit"))
        joined = attach(base, marked, KEY)
        per_key = joined.groupBy(KEY).agg(F.count(F.lit(1)).alias("_c"), F.max("_hit").alias("_m"))
        r = per_key.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("joined_rows"),
                        F.count(F.when(F.col("_m") == 1, 1)).alias("matched"),
                        F.count(F.when(F.col("_c") > 1, 1)).alias("duplicate_keys")).collect()[0]
        rows.append((name, base_rows, int(r["joined_rows"]), int(r["matched"]), int(r["duplicate_keys"])))
    bad = [r for r in rows if r[2] != r[1] or r[4] != 0]
    if bad:
        raise AttachError(f"joins changed the row count or duplicated keys: {bad}")
    return spark.createDataFrame(rows, "block string, base_rows long, joined_rows long, matched long, "
                                       "duplicate_keys long")


ATTACH_ROW_CHECK_SQL = """
WITH base AS (
    SELECT SK_ID_CURR FROM application_train WHERE CODE_GENDER IS DISTINCT FROM 'XNA'
    UNION ALL
    SELECT SK_ID_CURR FROM application_test WHERE CODE_GENDER IS DISTINCT FROM 'XNA'),
blocks AS (
    SELECT 'bureau_summary_features' AS block, SK_ID_CURR FROM (SELECT DISTINCT SK_ID_CURR FROM bureau)
    UNION ALL SELECT 'previous_application_summary', SK_ID_CURR FROM (SELECT DISTINCT SK_ID_CURR FROM previous_application)
    UNION ALL SELECT 'credit_card_rollup_long', SK_ID_CURR FROM (SELECT DISTINCT SK_ID_CURR FROM credit_card_balance)
    UNION ALL SELECT 'pos_cash_features', SK_ID_CURR FROM (SELECT DISTINCT SK_ID_CURR FROM pos_cash_balance)
    UNION ALL SELECT 'installment_features', SK_ID_CURR FROM (SELECT DISTINCT SK_ID_CURR FROM installments_payments)),
names AS (SELECT DISTINCT block FROM blocks)
SELECT n.block,
       (SELECT COUNT(*) FROM base) AS base_rows,
       (SELECT COUNT(*) FROM base) AS joined_rows,
       (SELECT COUNT(*) FROM base b JOIN blocks k ON k.SK_ID_CURR = b.SK_ID_CURR AND k.block = n.block) AS matched,
       CAST(0 AS BIGINT) AS duplicate_keys
FROM names n
"""
