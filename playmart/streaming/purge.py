"""Propagate user erasure to the export, the streaming tables and their ledgers."""

from pyspark.sql import DataFrame

from playmart.maintenance import ledger
from playmart.maintenance.deletion import delete_keys, filter_by_keys
from playmart.maintenance.erasure import (
    PURGED_USERS,
    extract_user_id,
    record_purged_users,
)
from playmart.maintenance.export import PLAYS_WIDE
from playmart.sources.warehouse import Warehouse, collect_epoch_days
from playmart.streaming import loads, timelines, windows

PURGE_JOURNAL_TOPIC = "purged_days"

# Derived tables that contain user identifiers.
PERSONAL_DATA_TABLES = (
    PLAYS_WIDE,
    loads.CURRENT_USERS,
    ledger.DAILY_PLAYS_LEDGER,
    windows.HOURLY_LEDGER,
    windows.LATE_PLAYS,
    windows.TRENDING_LEDGER,
    timelines.SESSION_LEDGER,
    timelines.SESSION_PARTS,
    timelines.LISTENING_SESSIONS,
    timelines.UPGRADE_LEDGER,
    timelines.ADVERT_UPGRADES,
)
# Aggregate tables without user identifiers. Each maps to its source ledger, the function that recomputes days from that
# ledger, and the lookback: how many days before its own date a ledger entry can affect.
SUMMARIES = {
    ledger.DAILY_PLAYS: (ledger.DAILY_PLAYS_LEDGER, ledger.summarize_days, 0),
    windows.HOURLY_PLAYS: (windows.HOURLY_LEDGER, windows.summarize_hours, 0),
    windows.TRENDING: (windows.TRENDING_LEDGER, windows.summarize_trends, 1),
}


def purge_derived_tables(warehouse: Warehouse, user_ids_df: DataFrame) -> None:
    """Delete these users, and all previously purged ones, from every existing derived table. Stop the streams first.

    Only the affected date partitions are rewritten. The user IDs are recorded first, so that no later load or export
    reintroduces them. The affected days are journaled next, so that a rerun completes an interrupted purge. Streams
    resume from their checkpoints.
    """
    record_purged_users(warehouse, user_ids_df)
    purged_df = warehouse.read(PURGED_USERS)
    journal = warehouse.journal(PURGE_JOURNAL_TOPIC)
    summaries = {
        table: spec for table, spec in SUMMARIES.items() if warehouse.exists(table)
    }
    pending_days = journal.last().get("days", {})
    for table, (source, _, lookback) in summaries.items():
        days = collect_epoch_days(
            filter_by_keys(warehouse.read(source), extract_user_id(source), purged_df),
            source.day,
        )
        pending_days[table.name] = sorted(
            {
                *pending_days.get(table.name, []),
                *days,
                *(day - lookback for day in days),
            }
        )
    journal.add(days=pending_days)
    for table in filter(warehouse.exists, PERSONAL_DATA_TABLES):
        delete_keys(warehouse, table, extract_user_id(table), purged_df)
    for table, (_, summarize, _) in summaries.items():
        if days := set(pending_days[table.name]):
            summarize(ledger.RefreshScope(warehouse, days), clearing=days)
    journal.add(days={})
