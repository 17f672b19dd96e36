"""Running aggregates over each key's ordered events, without sending all of a key's rows to one task.

A window partitioned by listener is skewed by high-volume accounts. Instead, each key's rows are split into sections,
hourly by default. Each section is processed independently, seeded by a carry-in row that aggregates the other sections.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    desc_nulls_first,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
)

from playmart.functions.times import HOUR_MS, epoch_hour


class RunningAggregate(NamedTuple):
    """Applies `combine` (F.min, F.max or F.sum) to `value` over the preceding rows, or the following rows if `ahead`."""

    combine: Callable[[Column | str], Column]
    value: Column
    ahead: bool = False


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    *,
    position: str = "ts",
    tiebreak: Sequence[str] = (),
    section: Column | None = None,
) -> DataFrame:
    """Add one column per entry of `aggregates`, computed over each key's rows ordered by `position`.

    The window frame excludes the current row, and the result is null if the frame has no values. Rows with the same
    position are ordered by `tiebreak`. Without one, `position` must be an integer and tied rows are excluded from each
    other's frames. `position` must not be null, and `section` must be non-decreasing in `position`.
    """
    sectioned_df = df.withColumns(
        {"_section": epoch_hour(position) if section is None else section}
        | {name: spec.value for name, spec in aggregates.items()}
    )
    section_aggs_df = sectioned_df.groupBy(*keys, "_section").agg(
        *(spec.combine(name).alias(name) for name, spec in aggregates.items())
    )
    # A carry-in row has a null position, so it sorts first in its section in either direction.
    carry_in_df = section_aggs_df.withColumns(
        {
            name: spec.combine(name).over(
                _build_preceding_window(keys, ["_section"], spec.ahead)
            )
            for name, spec in aggregates.items()
        }
    ).dropna(how="all", subset=list(aggregates))

    def build_section_window(spec: RunningAggregate) -> WindowSpec:
        window = _build_preceding_window(
            [*keys, "_section"], [position, *tiebreak], spec.ahead
        )
        return (
            window if tiebreak else window.rangeBetween(Window.unboundedPreceding, -1)
        )

    return (
        sectioned_df.unionByName(carry_in_df, allowMissingColumns=True)
        .withColumns(
            {
                name: spec.combine(name).over(build_section_window(spec))
                for name, spec in aggregates.items()
            }
        )
        .filter(col(position).isNotNull())
        .drop("_section")
    )


def _build_preceding_window(
    keys: Sequence[str], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    sort_order = desc_nulls_first if descending else asc_nulls_first
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(sort_order, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of the prior row's `ts` and `columns`, ordering each key's rows by those columns."""
    return with_running_aggregates(
        df,
        keys,
        {"previous": RunningAggregate(F.max, struct("ts", *columns))},
        tiebreak=columns,
    )


def split_by_hour(spans_df: DataFrame) -> DataFrame:
    """Split each span [`ts`, `end_ts`) at hour boundaries into rows with `hour`, `piece_start` and `piece_end`."""
    hours = sequence(epoch_hour("ts"), epoch_hour(col("end_ts") - 1))
    hour_start = col("hour") * HOUR_MS
    return spans_df.withColumn("hour", explode(hours)).withColumns(
        {
            "piece_start": greatest("ts", hour_start),
            "piece_end": least("end_ts", hour_start + HOUR_MS),
        }
    )


def merge_spans(spans_df: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Merge each key's non-overlapping spans (`first_ts`, `last_ts`, `plays`) that are at most `max_gap` apart.

    All spans of a key are processed in one task, so the caller must bound their number, e.g. to one per half hour.
    """
    window = Window.partitionBy(*keys).orderBy("first_ts")
    starts_new_span = coalesce(
        col("first_ts") - lag("last_ts").over(window) > max_gap, lit(True)
    )
    return (
        spans_df.withColumn("_opens", starts_new_span)
        .withColumn("_run", count_if("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("plays").alias("plays"),
        )
        .drop("_run")
    )
