"""SQL-style inserts: columns are bound by position, and one oversized string rejects the entire insert."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    count,
    count_if,
    exists,
    lit,
    octet_length,
)

from playmart.operators.frames import create_literal_df
from playmart.plans import star
from playmart.schemas import FACT_COLUMNS, SONGPLAYS, STAR_TABLES, Table
from playmart.session import stored
from playmart.sources.warehouse import Warehouse

INSERT_REPORT_SCHEMA = {
    "table_name": "string",
    "rows_offered": "bigint",
    "rows_too_wide": "bigint",
    "first_column": "string",
    "status": "string",
    "row_count": "bigint",
}


class InsertStats(NamedTuple):
    """An insert's input row count, the number of rows exceeding a column width, and the first offending column."""

    rows: int
    too_wide: int
    column: str | None


class ColumnWidthError(ValueError):
    """Raised when an insert contains a string that exceeds its column's width. Nothing is written."""

    def __init__(self, table: Table, stats: InsertStats):
        super().__init__(
            f"{table.name}.{stats.column}: {stats.too_wide} of {stats.rows} rows hold text that is too wide"
        )
        self.offer = stats


def insert(
    warehouse: Warehouse, table: Table, columns: Sequence[str], values: DataFrame
) -> InsertStats:
    """Append `values` as a single load, mapping its columns to `columns` by position.

    Omitted columns are null, except for fact ids, which continue from the existing ones. Values are never truncated
    or padded: any value that exceeds its column's width in UTF-8 bytes raises ColumnWidthError.
    """
    if len(columns) != len(values.columns) or not set(columns) <= table.columns.keys():
        raise ValueError(
            f"Name one column of {table.name} for each of the {len(values.columns)} values"
        )
    omitted_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in table.columns.items()
        if name not in columns
    }
    exceeds_width = {
        name: octet_length(name) > width
        for name in table.columns
        if (width := table.width(name))
    }
    with stored(values.toDF(*columns).withColumns(omitted_columns)) as df:
        has_violation = exists(
            array(lit(False), *exceeds_width.values()), lambda exceeded: exceeded
        )
        row_count, invalid_count, *violations = df.agg(
            count("*"), count_if(has_violation), *map(bool_or, exceeds_width.values())
        ).first()
        stats = InsertStats(
            row_count,
            invalid_count,
            next(
                (
                    name
                    for name, violated in zip(exceeds_width, violations, strict=True)
                    if violated
                ),
                None,
            ),
        )
        if invalid_count:
            raise ColumnWidthError(table, stats)
        if table == SONGPLAYS and table.key in omitted_columns:
            df = star.with_songplay_ids(
                df.drop(table.key),
                star.get_next_songplay_id(warehouse, warehouse.read(table)),
            )
        warehouse.append(table, df)
    return stats


def insert_star(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Insert derived rows into each star table, continuing past rejected inserts. Returns one result per table."""
    warehouse.create(*STAR_TABLES)
    results = []
    for table in STAR_TABLES:
        columns = FACT_COLUMNS if table == SONGPLAYS else list(table.columns)
        values = (
            star.build_facts(events, catalog)
            if table == SONGPLAYS
            else star.derive_table(table, events, catalog)
        )
        try:
            stats, status = insert(warehouse, table, columns, values), "loaded"
        except ColumnWidthError as error:
            stats, status = error.offer, "failed"
        results.append((table.name, *stats, status, warehouse.read(table).count()))
    return create_literal_df(warehouse.spark, INSERT_REPORT_SCHEMA, results)
