"""Numeric column expressions."""

import heapq
import itertools
from collections.abc import Set

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

MAX_RANGES = 32


def is_finite(column: str) -> Column:
    """Return true for finite values, false for NaN and either infinity, and null for null."""
    return F.abs(column) < float("inf")


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum `amount` over the rows matching the optional `condition`. An empty sum is 0 rather than null."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(
        F.sum(amount if condition is None else when(condition, amount)), lit(0)
    )


def isin_with_pushdown(column: str, values: Set[int | None]) -> Column:
    """Build a null-safe IN filter on an integer column that supports Parquet predicate pushdown.

    The IN list prunes row groups through dictionary filtering. Page skipping requires range predicates, so the
    values are also covered by up to `MAX_RANGES` ranges, split at the largest gaps.
    """
    sorted_values = sorted(values - {None})
    null_match = isnull(column) & lit(None in values)
    if not sorted_values:
        return null_match
    split_indices = heapq.nlargest(
        MAX_RANGES - 1,
        range(1, len(sorted_values)),
        key=lambda i: sorted_values[i] - sorted_values[i - 1],
    )
    index_ranges = itertools.pairwise([0, *sorted(split_indices), len(sorted_values)])
    range_sql = " OR ".join(
        f"`{column}` >= {sorted_values[start]}L AND `{column}` <= {sorted_values[end - 1]}L"
        for start, end in index_ranges
    )
    return null_match | expr(
        f"`{column}` IN ({', '.join(f'{value}L' for value in sorted_values)}) AND ({range_sql})"
    )
