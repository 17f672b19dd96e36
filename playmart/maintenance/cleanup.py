"""Deduplicate redelivered log events and purge closed accounts from the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from playmart.functions.events import CLOSE_ACCOUNT_PAGE, is_page, all_not_null
from playmart.functions.numbers import total
from playmart.maintenance import archive, report_totals
from playmart.maintenance.deletion import delete_keys
from playmart.maintenance.erasure import (
    PURGED_USERS,
    extract_user_id,
    record_purged_users,
)
from playmart.maintenance.listener_data import LISTENER_DOCUMENTS
from playmart.operators.frames import create_literal_df
from playmart.plans import publishing, upkeep
from playmart.schemas import QUARANTINE, SONGPLAYS, STAGING_EVENTS, USERS, Table
from playmart.session import small_tasks
from playmart.sources.warehouse import Warehouse

CLEAN_LOG = Table(
    "clean_log",
    {**STAGING_EVENTS.columns, "log_date": "date", "copies": "bigint"},
    by_load=False,
)

# Tables in which batch jobs store user data copied from the event log, the fact table and the user dimension.
DERIVED_USER_DATA_TABLES = (
    QUARANTINE,
    CLEAN_LOG,
    upkeep.LAST_REQUESTS,
    upkeep.USER_PLAYS,
    publishing.VERSION_TABLES[SONGPLAYS],
    publishing.VERSION_TABLES[USERS],
    LISTENER_DOCUMENTS,
)

PURGE_REPORT_SCHEMA = {
    "table_name": "string",
    "rows_before": "bigint",
    "rows_deleted": "bigint",
    "rows_after": "bigint",
    "users_deleted": "bigint",
}


def write_clean_log(warehouse: Warehouse, events: DataFrame) -> None:
    """Overwrite `clean_log` with the deduplicated events, each with its earliest `log_date` and number of `copies`."""
    deduplicated = events.groupBy(*STAGING_EVENTS.columns).agg(
        F.min("log_date").alias("log_date"), count("*").alias("copies")
    )
    with small_tasks(events):
        warehouse.replace(CLEAN_LOG, deduplicated)


def get_closed_accounts(events: DataFrame) -> DataFrame:
    """Return the distinct `userid` of each user who has closed their account."""
    return (
        events.filter(is_page(CLOSE_ACCOUNT_PAGE) & all_not_null("userid"))
        .select("userid")
        .distinct()
    )


def purge_closed_accounts(
    warehouse: Warehouse,
    log_table: Table = STAGING_EVENTS,
    other_tables: Sequence[Table] = (SONGPLAYS, USERS),
) -> DataFrame:
    """Delete users with closed accounts from `log_table` and from `other_tables`, which have a `user_id` column.

    The users are also purged from DERIVED_USER_DATA_TABLES, the archives and the materialized reports. Their ids are
    recorded first, so later loads cannot reintroduce them and a rerun completes an interrupted purge. Only the loads
    that contain their rows are rewritten. Returns the row counts for `log_table` and `other_tables`.
    """
    record_purged_users(warehouse, get_closed_accounts(warehouse.read(log_table)))
    purged_users = warehouse.read(PURGED_USERS)
    derived_tables = [
        (warehouse, table)
        for table in DERIVED_USER_DATA_TABLES
        if warehouse.exists(table)
    ]
    for target_warehouse, table in [
        *derived_tables,
        *archive.iter_archived_tables(warehouse),
    ]:
        delete_keys(target_warehouse, table, extract_user_id(table), purged_users)
    report_rows = [
        _purge_table(warehouse, table, purged_users)
        for table in (*other_tables, log_table)
    ]
    if report_totals.has_materialized_reports(warehouse):
        report_totals.update_reports(warehouse)
        report_totals.compact_reports(warehouse)
    return create_literal_df(warehouse.spark, PURGE_REPORT_SCHEMA, report_rows)


def _purge_table(
    warehouse: Warehouse, table: Table, purged_users: DataFrame
) -> tuple[str, int, int, int, int]:
    user_counts = (
        warehouse.read(table).groupBy(extract_user_id(table).alias("user_id")).count()
    )
    flagged_counts = user_counts.join(
        purged_users.withColumn("is_closed", lit(True)), "user_id", "left"
    )
    rows_before, users_deleted = flagged_counts.agg(
        total("count"), count("is_closed")
    ).first()
    if users_deleted:
        delete_keys(warehouse, table, extract_user_id(table), purged_users)
    rows_after = warehouse.read(table).count()
    return table.name, rows_before, rows_before - rows_after, rows_after, users_deleted
