"""Chat logs as training texts: snapshots of growing conversations collapse into the
longest one, which is then rendered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.shared import corpus_table, hot_join, saved


def maximal_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                          text_col: str = "text") -> DataFrame:
    """The turns ``(id, position, role, text)`` of conversations that no other continues.

    Services log a conversation again after each reply. A conversation whose turns are
    the first turns of a longer one is dropped, and of equal ones the smallest id stays.

    Every turn is hashed with its position, and the running XOR of two such hashes stands
    for all turns so far. Conversations end in a hash; those whose end is a longer one's
    prefix go by an anti-join. Only hashes are shuffled for that.

    Turns are ordered by number, then role and text; rows that repeat all three count
    once. A null role or text differs from an empty one here. Turns without a conversation
    id belong to none and are left out.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                        F.col(text_col).alias("text")).where("id is not null").distinct()
    order = Window.partitionBy("id").orderBy("turn", "role", "text")
    placed = saved(rows.withColumn("position", F.row_number().over(order)).select("id", "position", "role", "text"), "turns")
    told = [F.col("position"), F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))]
    hashed = placed.select("id", "position", F.xxhash64(*told).alias("h"), F.xxhash64(F.lit(1), *told).alias("g"))
    so_far = Window.partitionBy("id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    following = Window.partitionBy("id").orderBy("position")
    prefixes = saved(hashed.select("id", "position", F.bit_xor("h").over(so_far).alias("a"), F.bit_xor("g").over(so_far)
                                   .alias("b"), F.lead("position").over(following).isNull().alias("whole")), "prefixes")
    same = ["position", "a", "b"]
    ends = prefixes.where("whole").groupBy(*same).agg(F.min("id").alias("id"))
    longest = ends.join(prefixes.where("not whole").select(*same).distinct(), same, "left_anti").select("id")
    return hot_join(placed, longest, "id")


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One training text per maximal conversation: ``(id, n_turns, text)``.

    A turn reads ``<|im_start|>role``, its text and ``<|im_end|>``, each turn on new lines.
    These markers lose their first bar inside a text or a role, and white space in a role
    becomes ``_``, so that nothing can pose as a turn. A null or blank role reads ``unknown``, a
    null text is empty. Texts of any length stay whole; other columns are dropped. See
    :func:`maximal_conversations` for which conversations stay.
    """
    kept = maximal_conversations(turns, id_col, turn_col, role_col, text_col)

    def plain(value: Column) -> Column:
        return F.regexp_replace(value, r"<\|(im_start|im_end)\|>", "<$1|>")

    role = F.regexp_replace(plain(F.trim("role")), r"\s+", "_")
    turn = F.concat(F.lit("<|im_start|>"), F.when(role != "", role).otherwise("unknown"), F.lit("\n"),
                    plain(F.coalesce("text", F.lit(""))), F.lit("<|im_end|>\n"))
    lines = F.array_sort(F.collect_list(F.struct("position", turn.alias("line"))))
    return kept.groupBy("id").agg(F.count(F.lit(1)).alias("n_turns"), F.array_join(
        F.transform(lines, lambda x: x["line"]), "").alias("text")).withColumnRenamed("id", id_col)


def conversation_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``conversations`` without logged snapshots, one text each."""
    return format_chats(corpus_table(spark, tables_dir, "conversations"))
