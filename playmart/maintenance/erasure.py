"""Track purged users so that later loads, deliveries and exports exclude them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract

from playmart.operators.joins import lookup_join
from playmart.schemas import QUARANTINE, Table
from playmart.sources.warehouse import Warehouse

PURGED_USERS = Table("purged_users", {"user_id": "bigint"})


def record_purged_users(warehouse: Warehouse, user_ids: DataFrame) -> None:
    """Add the ids in the single-column DataFrame `user_ids` to `purged_users`."""
    warehouse.create(PURGED_USERS)
    warehouse.append(
        PURGED_USERS,
        exclude_purged_users(warehouse, user_ids.toDF("user_id").distinct(), "user_id"),
    )


def exclude_purged_users(
    warehouse: Warehouse, df: DataFrame, user_col: Column | str
) -> DataFrame:
    """Filter out rows that belong to purged users. Rows with a null `user_col` are kept."""
    if not warehouse.exists(PURGED_USERS):
        return df
    keyed_df = df.withColumn(
        "_user", col(user_col) if isinstance(user_col, str) else user_col
    )
    return lookup_join(
        keyed_df, warehouse.read(PURGED_USERS).toDF("_user"), ["_user"], "left_anti"
    ).drop("_user")


def extract_user_id(table: Table) -> Column:
    """Return the table's user id expression. Quarantined records may not be valid JSON, so they are parsed by regex."""
    if table == QUARANTINE:
        return regexp_extract(
            "record", r'(?i)"user_?id"\s*:\s*"?(-?[0-9]+)', 1
        ).try_cast("bigint")
    return col("userid" if "userid" in table.columns else "user_id")
