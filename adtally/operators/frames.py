"""Build DataFrames from unions and literal values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.functions.dates import date_literal


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like :func:`union_by_name`, but prepend a ``label_col`` column with each DataFrame's key."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence[object]], ddl: str
) -> DataFrame:
    """Build a small or empty DataFrame from plan literals, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    structs = [F.struct(*map(_literal, row)).cast(schema) for row in rows]
    if not structs:
        return spark.sql(
            f"SELECT inline(CAST(array() AS array<struct<{ddl}>>)) LIMIT 0"
        )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def _literal(value: object) -> Column:
    return date_literal(value) if type(value) is date else F.lit(value)
