"""Helpers for creating and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from playmart.schemas import to_ddl


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from literal values. Unlike createDataFrame, this starts no Python workers."""
    rows_json = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{to_ddl(columns)}>>"))
    )


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery, for use in another DataFrame's expressions."""
    return df.agg(aggregate).scalar()
