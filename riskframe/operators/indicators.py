"""One-hot encoding of text columns with any number of values.

:class:`riskframe.operators.clean.OneHotEncoder` makes a column per value, which suits a few
hundred. Here the values are numbered in a table of their own and joined, and each row only
lists the indicators that are 1.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions import col
from riskframe.operators.clean import vocabulary_frame
from riskframe.operators.relational import number_rows


def number_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The indicators of text columns: ``(column_name, value, position, n)``.

    Positions run from 0 by column name and value, ``n`` counts the rows. Null has no indicator."""
    values = number_rows(vocabulary_frame(df, columns), [F.col("column_name").asc(), F.col("value").asc()], "position")
    return values.select("column_name", "value", (F.col("position") - 1).alias("position"), "n")


def set_positions(df: DataFrame, key: str, columns: Sequence[str], values: DataFrame) -> DataFrame:
    """For each row of ``df`` (unique on ``key``) the sorted ``positions`` of its indicators.

    Null, and values that ``values`` doesn't list, set none; such rows keep an empty list.
    A value that most rows share is no hot key: rows are not laid out by value before the
    join, so adaptive execution can broadcast the values or split the value's rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")) for c in columns])
    found = (df.select(col(key), F.inline(pairs)).join(values.select("column_name", "value", "position"), ["column_name", "value"], "left")
             .groupBy(col(key)).agg(F.array_sort(F.collect_list("position")).alias("positions")))
    return found
