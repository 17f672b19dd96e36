"""Export all data held about each user as JSON documents, for data subject access requests."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
    to_json,
)

from playmart.functions.times import floor_div, truncated_div
from playmart.maintenance.erasure import exclude_purged_users
from playmart.operators.frames import union_all
from playmart.operators.numbering import with_row_number_per_key
from playmart.schemas import Layout, Table
from playmart.sources.warehouse import Warehouse

ROWS_PER_DOCUMENT = 1_000
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

LISTENER_DOCUMENTS = Table(
    "listener_documents",
    {
        "user_id": "bigint",
        "table_name": "string",
        "part_no": "int",
        "records": "bigint",
        "first_ms": "bigint",
        "last_ms": "bigint",
        "document": "string",
    },
    layout=Layout(
        sorted_by=("user_id", "table_name", "part_no"),
        compression="zstd",
        looked_up_by=("user_id",),
    ),
)


def export_listeners(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    part_rows: int = ROWS_PER_DOCUMENT,
) -> None:
    """Overwrite `listener_documents` with each user's rows from `tables`, a mapping of table name to DataFrame.

    A user's rows in each table are sorted by timestamp, nulls first, and split into parts of at most `part_rows` rows.
    Each part is a JSON array of objects containing every column. This bounds document and task size for very active
    accounts. Rows with a null user id and rows of purged users are excluded.
    """
    document_dfs = (
        _build_documents(warehouse, table_name, df, part_rows)
        for table_name, df in tables.items()
    )
    warehouse.replace(LISTENER_DOCUMENTS, union_all(document_dfs))


def get_listener_documents(warehouse: Warehouse, user_id: int) -> DataFrame:
    """Return one user's documents, ordered by table and part. Bloom filters skip nearly all other users' data."""
    return (
        warehouse.read(LISTENER_DOCUMENTS)
        .filter(col("user_id") == user_id)
        .orderBy("table_name", "part_no")
    )


def _build_documents(
    warehouse: Warehouse, table_name: str, df: DataFrame, part_rows: int
) -> DataFrame:
    user_col = col("userid" if "userid" in df.columns else "user_id")
    filtered_df = exclude_purged_users(
        warehouse, df.filter(user_col.isNotNull()), user_col
    )
    records_df = filtered_df.select(
        user_col.alias("user_id"),
        _get_epoch_millis(df).alias("ms"),
        struct(*df.columns).alias("record"),
    )
    numbered_df = with_row_number_per_key(records_df, "number", ["user_id"], ["ms"])
    part_no = (
        (truncated_div(col("number") - 1, part_rows) + 1).cast("int").alias("part_no")
    )
    sorted_records = sort_array(collect_list(struct("number", "record")))["record"]
    return numbered_df.groupBy("user_id", part_no).agg(
        lit(table_name).alias("table_name"),
        count("*").alias("records"),
        F.min("ms").alias("first_ms"),
        F.max("ms").alias("last_ms"),
        to_json(sorted_records, JSON_OPTIONS).alias("document"),
    )


def _get_epoch_millis(df: DataFrame) -> Column:
    if "start_time" in df.columns:
        return floor_div(
            expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', start_time)"),
            1_000,
        )
    return col("ts") if "ts" in df.columns else lit(None).cast("bigint")
