"""Optimize physical table layout: bucketing (slices) for joins, or Z-order clustering for lookups."""

import dataclasses
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    lit,
    pmod,
    regexp_extract,
    shiftright,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from playmart.operators.joins import lookup_join
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STARTED_ON,
    TIME,
    USERS,
    Layout,
    Table,
)
from playmart.session import materialize
from playmart.sources.warehouse import Warehouse

# Distribution keys that co-locate the rows joined by the star schema and its reports.
DISTRIBUTION_KEYS = {
    STAGING_EVENTS: ("sessionid",),
    STAGING_SONGS: ("artist_name", "title"),
    SONGPLAYS: ("song_id",),
    USERS: ("user_id",),
    SONGS: ("song_id",),
    ARTISTS: ("artist_id",),
    TIME: (),
}

ROWS_PER_FILE = 4_000_000
# A clustered table has at least 2 ** MIN_CELL_BITS cells, and each column at least 2 ** MIN_RANK_BITS ranks.
MIN_CELL_BITS = 6
MIN_RANK_BITS = 8
MAX_CLUSTER_COLUMNS = 4
SAMPLE_SIZE = 100_000


def get_standard_layout(
    table: Table, slices: int = 16, compression: str | None = None
) -> Layout:
    """Return a layout with the table's default distribution key, sorted by timestamp if present, else by that key."""
    distribution_key = DISTRIBUTION_KEYS[table]
    return Layout(
        distribution_key,
        slices,
        tuple(table.columns.keys() & {"ts", "start_time"}) or distribution_key,
        compression,
    )


def set_layout(warehouse: Warehouse, table: Table, layout: Layout) -> None:
    """Apply a layout that persists until the next reset. The table's rows and loads are preserved.

    Each slice is joined by one task, so use about as many slices as the cluster has cores.
    """
    _require_columns(
        warehouse.definition(table),
        [*layout.distributed_by, *layout.sorted_by, *layout.looked_up_by],
    )
    if not warehouse.exists(table):
        warehouse.create(dataclasses.replace(table, layout=layout))
    elif warehouse.definition(table).layout != layout:
        warehouse.replace(table, warehouse.read(table, bookkeeping=True), layout)


def get_key_distribution(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return each distribution key value with its `row_count` and the `slice` that stores those rows."""
    if not (distribution_key := warehouse.definition(table).layout.distributed_by):
        raise ValueError(f"{table.name} has no distribution key")
    slice_col = (
        regexp_extract("_metadata.file_name", r"_([0-9]+)\.c[0-9]+\.", 1)
        .cast("int")
        .alias("slice")
    )
    key_slices_df = warehouse.read(table, bookkeeping=True).select(
        *distribution_key, slice_col
    )
    return key_slices_df.groupBy(*distribution_key, "slice").agg(
        count("*").alias("row_count")
    )


def cluster_table(
    warehouse: Warehouse,
    table: Table,
    columns: Sequence[str],
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Rewrite the table in Z-order so that a lookup on any one of `columns` can skip most files.

    Each value is mapped to its quantile rank, and the bits of the ranks are interleaved. A file holds one Z-order cell,
    and thus a narrow range of every column: with n files and two columns, a lookup opens about sqrt(n) of them. Bloom
    filters then skip row groups whose min/max range covers the value but that do not contain it. The table's timestamp
    is clustered by date.

    Loads remain in separate partitions so they can still be undone. Later loads get Bloom filters, but are not
    Z-ordered until the next call. On failure, the table is unchanged.
    """
    layout = warehouse.definition(table).layout
    if layout.distributed_by or layout.sorted_by:
        raise ValueError(
            f"{table.name} is arranged by a distribution or sort key; give it a plain layout first"
        )
    if not 0 < len(columns) <= MAX_CLUSTER_COLUMNS:
        raise ValueError(f"Cluster by 1 to {MAX_CLUSTER_COLUMNS} columns")
    _require_columns(warehouse.definition(table), columns)
    df = warehouse.read(table, bookkeeping=True)
    cluster_cols = [
        _get_data_skipping_column(table, name) for name in dict.fromkeys(columns)
    ]
    row_count = df.count()
    cell_bits = max(MIN_CELL_BITS, (row_count // rows_per_file).bit_length())
    rank_bits = max(MIN_RANK_BITS, math.ceil(cell_bits / len(cluster_cols)))
    sample_df = (
        df.select(*cluster_cols)
        .sample(SAMPLE_SIZE / max(row_count, SAMPLE_SIZE), seed=0)
        .limit(SAMPLE_SIZE)
    )
    z_values_df = _with_z_order(df, materialize(sample_df), rank_bits)
    cells_df = z_values_df.withColumn(
        "_cell", shiftright("_z", rank_bits * len(cluster_cols) - cell_bits)
    )
    clustered_df = _repartition_by_cell(cells_df, rows_per_file).sortWithinPartitions(
        *table.partition_columns, "_z"
    )
    warehouse.replace(
        table,
        clustered_df,
        dataclasses.replace(layout, looked_up_by=tuple(cluster_cols)),
    )


def lookup_rows(warehouse: Warehouse, table: Table, **values: object) -> DataFrame:
    """Return rows matching `values`, using predicates that push down to Parquet. Pass the table's timestamp as a date."""
    df = warehouse.read(table, bookkeeping=True)
    for name, value in values.items():
        column = _get_data_skipping_column(table, name)
        df = df.filter(
            col(column).eqNullSafe(lit(value).cast(df.schema[column].dataType))
        )
    return df.select(*table.columns)


def _require_columns(table: Table, columns: Sequence[str]) -> None:
    if missing_cols := [name for name in columns if name not in table.stored_columns]:
        raise ValueError(f"{table.name} has no column {', '.join(missing_cols)}")


def _get_data_skipping_column(table: Table, column: str) -> str:
    return STARTED_ON if column == table.dated_by else column


def _with_z_order(df: DataFrame, sample_df: DataFrame, rank_bits: int) -> DataFrame:
    """Add the Z-value `_z` over the columns of `sample_df`. The sampled quantiles affect only file sizes.

    A binary search over each column's quantiles computes its rank, most significant bit first. Nulls rank lowest.
    """
    cluster_cols = sample_df.columns
    quantiles = [
        _compute_quantiles(sample_df, name, 2**rank_bits) for name in cluster_cols
    ]
    rank_cols = [f"_rank{i}" for i in range(len(cluster_cols))]
    ranked_df = df.withColumns(dict.fromkeys(rank_cols, lit(0)))
    for bit in reversed(range(rank_bits)):
        increments = {
            rank_col: when(
                col(name) >= get(boundaries, col(rank_col) + 2**bit), 2**bit
            ).otherwise(0)
            for name, boundaries, rank_col in zip(
                cluster_cols, quantiles, rank_cols, strict=True
            )
        }
        ranked_df = ranked_df.withColumns(
            {
                rank_col: col(rank_col) + increment
                for rank_col, increment in increments.items()
            }
        )
    interleaved_bits = (
        f"shiftleft(bigint(bit_get({rank_col}, {bit})), {bit * len(rank_cols) + offset})"
        for bit in range(rank_bits)
        for offset, rank_col in enumerate(reversed(rank_cols))
    )
    return ranked_df.withColumn("_z", expr(" | ".join(interleaved_bits))).drop(
        *rank_cols
    )


def _compute_quantiles(sample_df: DataFrame, column: str, num_quantiles: int) -> Column:
    """Return an array of the lower bounds of `num_quantiles` equal-frequency bins of the sample."""
    sorted_values_df = sample_df.agg(sort_array(collect_list(column)).alias("values"))
    quantiles_expr = f"transform(sequence(0L, {num_quantiles - 1}), share -> get(values, int(share * size(values) div {num_quantiles})))"
    [quantiles_json] = sorted_values_df.select(to_json(expr(quantiles_expr))).first()
    return from_json(
        lit(quantiles_json),
        f"array<{sample_df.schema[column].dataType.simpleString()}>",
    )


def _repartition_by_cell(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition to about one Z-order cell per file, splitting oversized cells (e.g. from hot keys) across tasks."""
    task_counts_df = df.groupBy("_cell").agg(
        ceil(count("*") / rows_per_task).alias("_tasks")
    )
    offsets_df = materialize(
        task_counts_df.withColumn(
            "_first", F.sum("_tasks").over(Window.orderBy("_cell")) - col("_tasks")
        )
    )
    [num_partitions] = offsets_df.agg(F.sum("_tasks")).first()
    partition_id = col("_first") + pmod(xxhash64(*df.columns), col("_tasks"))
    return lookup_join(df, offsets_df, ["_cell"]).repartitionById(
        num_partitions or 1, partition_id.cast("int")
    )
