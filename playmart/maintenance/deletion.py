"""Delete rows from stored tables by atomically rewriting only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from playmart.operators.bloom import semi_join
from playmart.operators.joins import lookup_join
from playmart.schemas import Table
from playmart.sources.warehouse import Warehouse, in_partitions, collect_partitions

RowFilter = Callable[[DataFrame], DataFrame]


def delete_where(
    warehouse: Warehouse, table: Table, condition: Column, finishing: Sequence[str] = ()
) -> None:
    """Delete the rows matching `condition`. If any match, the same commit marks the `finishing` loads as finished."""
    should_delete = coalesce(condition, lit(False))
    _delete_rows(
        warehouse,
        table,
        lambda df: df.filter(condition),
        lambda df: df.filter(~should_delete),
        finishing,
    )


def delete_keys(
    warehouse: Warehouse, table: Table, key: Column, keys: DataFrame
) -> None:
    """Delete the rows whose `key` is in the single column of `keys`. Null keys never match, but nulls in structs do."""

    def exclude_keys(df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("_key", key)
        return lookup_join(
            keyed_df, keys.toDF("_key"), ["_key"], "left_anti", heat_from=keyed_df
        )

    _delete_rows(
        warehouse, table, lambda df: filter_by_keys(df, key, keys), exclude_keys
    )


def filter_by_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows that `delete_keys` would delete."""
    return semi_join(df.withColumn("_key", key), keys.toDF("_key")).drop("_key")


def _delete_rows(
    warehouse: Warehouse,
    table: Table,
    delete_filter: RowFilter,
    retain_filter: RowFilter,
    finishing: Sequence[str] = (),
) -> None:
    table_df = warehouse.read(table, bookkeeping=True)
    if not table.partition_columns:
        if not delete_filter(table_df).isEmpty():
            warehouse.replace(table, retain_filter(table_df))
    elif affected_partitions := collect_partitions(table, delete_filter(table_df)):
        warehouse.rewrite(
            table,
            affected_partitions,
            retain_filter(table_df.filter(in_partitions(table, affected_partitions))),
            finishing,
        )
