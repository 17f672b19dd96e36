"""Surrogate keys and row numbers, generated without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from playmart.operators.joins import lookup_join
from playmart.session import materialize

# monotonically_increasing_id() stores a row's index within its partition in this many low bits.
_ROW_BITS = 33


def with_surrogate_key(
    df: DataFrame, column_name: str, seed: int = 1, step: int = 1
) -> DataFrame:
    """Prepend a unique id column of the form seed + n * step. This needs no shuffle, but leaves gaps between partitions.

    The ids are not stable until the result is written.
    """
    return df.select(
        (monotonically_increasing_id() * step + seed).alias(column_name), "*"
    )


def get_next_surrogate_key(existing_df: DataFrame, column_name: str) -> int:
    """Return the smallest positive id greater than all existing ids."""
    return max(existing_df.agg(F.max(column_name)).first()[0] or 0, 0) + 1


def with_row_number(
    df: DataFrame, column_name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a consecutive, 1-based row number in the given order.

    Rows are range-partitioned, numbered within each partition and offset by the sizes of the preceding partitions.
    Only those sizes are collected to the driver.
    """
    numbered_df = materialize(
        df.orderBy(*order_by).withColumn(column_name, monotonically_increasing_id())
    )
    partition_id = shiftright(column_name, _ROW_BITS).cast("int")
    partition_sizes = dict(numbered_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = get(
        expr(f"array({', '.join(f'{value}L' for value in offsets)})"), partition_id
    )
    return numbered_df.withColumn(
        column_name, offset + col(column_name).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def with_row_number_per_key(
    df: DataFrame,
    column_name: str,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a consecutive, 1-based row number within each key in the given order. Keys must not be null.

    Unlike a window function, this distributes a hot key across many tasks, even if all its rows tie.
    """
    tagged_df = df.withColumn("_origin", spark_partition_id())
    numbered_df = with_row_number(
        tagged_df, column_name, [*keys, *order_by, "_origin"]
    ).drop("_origin")
    offsets_df = materialize(
        numbered_df.groupBy(*keys).agg(F.min(column_name).alias("_first"))
    )
    joined_df = lookup_join(
        numbered_df, offsets_df, keys, spread_by=[column_name], heat_from=numbered_df
    )
    return joined_df.select(
        *df.columns, (col(column_name) - col("_first") + 1).alias(column_name)
    )
