"""Select the top rows per group without sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based `position`.

    Spark pushes this window group limit below the shuffle, so each task sends at most `n` rows per group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def max_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the lexicographic maximum of `columns` per key, with nulls sorting lowest, plus any `extra_aggs`."""
    max_df = df.groupBy(*keys).agg(
        F.max(struct(*columns)).alias("_best"),
        *(agg.alias(name) for name, agg in extra_aggs.items())
    )
    return max_df.select(*keys, "_best.*", *extra_aggs)
