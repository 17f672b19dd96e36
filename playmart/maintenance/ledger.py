"""Incrementally maintain summary tables that stay exact with late-arriving data.

Distinct counts are not additive, so each such summary is backed by a ledger: the columns it needs from every delivery,
partitioned by event date and sorted by user. Each user contributes to a summary independently of all others. A delivery
is therefore appended to the ledger, its users' entries are aggregated with and without it, and the delta is applied to
the summary. For days with only a few late rows, those entries are looked up by user id.

An interrupted run may leave a delivery partially applied. The next delivery then recomputes the affected days from all
of their ledger entries.
"""

import itertools
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence, Set
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, unix_date, xxhash64

from playmart.functions.numbers import isin_with_pushdown
from playmart.functions.times import (
    DAY_MS,
    is_valid_epoch_millis,
    midnight_millis,
    date_in_days,
    utc_date,
)
from playmart.maintenance.deletion import filter_by_keys
from playmart.maintenance.erasure import exclude_purged_users
from playmart.operators.bloom import approx_semi_join
from playmart.operators.frames import union_all
from playmart.plans import star
from playmart.schemas import CHANGE, LOAD_ID, Layout, Table
from playmart.session import stored
from playmart.sources.warehouse import (
    Partition,
    Warehouse,
    in_partitions,
    net_changes,
    new_load_id,
)

Aggregator = Callable[[DataFrame], DataFrame]

MAX_LOADS_PER_DAY = 16
# Maximum number of users looked up by id per delivery. Busier days are scanned instead, with the same result.
MAX_LOOKUPS = 4096
USER_SORTED_LAYOUT = Layout(sorted_by=("userid", "ts"))

DAILY_PLAYS_LEDGER = Table(
    "daily_plays_ledger",
    {
        "play_date": "date",
        "artist": "string",
        "song": "string",
        "userid": "bigint",
        "sessionid": "bigint",
        "ts": "bigint",
    },
    day="play_date",
    layout=USER_SORTED_LAYOUT,
)

DAILY_PLAYS = Table(
    "daily_plays",
    {"play_date": "date", "artist": "string", "plays": "bigint", "listeners": "bigint"},
    day="play_date",
    by_load=False,
)


@dataclass(frozen=True)
class RefreshScope:
    """Scope of a full refresh, which re-aggregates all rows on the given `days`."""

    warehouse: Warehouse
    days: set[int]

    def read(self, table: Table, reach: int = 0) -> DataFrame:
        """Read the rows in scope and those within `reach` days of them, including bookkeeping columns."""
        return self.warehouse.read(table, bookkeeping=True).filter(
            date_in_days(table.day, _expand_days(self.days, reach))
        )

    def entries(
        self, ledger: Table, reach: int = 0
    ) -> AbstractContextManager[DataFrame]:
        """Like `read`, but return a context manager for the ledger entries passed to `update` and `totals`."""
        return nullcontext(self.read(ledger, reach))

    def update(
        self, table: Table, entries: DataFrame, aggregate: Aggregator, days: Set[int]
    ) -> None:
        """Refresh `days` of a signed table. `aggregate` maps entries to the table's distinct rows for those days."""
        deltas_df = _to_signed_deltas(table, aggregate(entries), 1)
        if stale_partitions := _get_partitions_for_days(self.warehouse, table, days):
            self.warehouse.rewrite(
                table,
                stale_partitions,
                deltas_df.withColumn(LOAD_ID, lit(new_load_id())),
            )
        else:
            self.warehouse.append(table, deltas_df)

    def contenders(
        self, table: Table, ranking_table: Table, days: Set[int]
    ) -> DataFrame:
        """Return the rows of a counts table that are candidates for the top-N `ranking_table`. Call after `update`."""
        return self.warehouse.read_days(table, days)

    def totals(
        self,
        table: Table,
        entries: DataFrame,
        aggregate: Aggregator,
        count_cols: Sequence[str],
    ) -> DataFrame:
        """Compute full-day totals from the `entries` in scope. `count_cols` must be additive across users."""
        return aggregate(entries)


@dataclass(frozen=True)
class LoadRefreshScope(RefreshScope):
    """Scope of an incremental refresh, limited to rows whose `key` is among the keys `touched` by one load.

    Assumes the summary is correct for all earlier loads. On `quiet_days` (low-traffic days), the load only has rows for
    the user ids in `stragglers`, so only those users are read. Each user's entries are therefore complete near the
    load's rows. Entries further away may be read only partially, but they cancel out of the delta.
    """

    load_id: str
    key: Column
    touched: DataFrame
    quiet_days: set[int]
    stragglers: set[int | None]
    # Separate from `load_id`: a load rerun after compaction is a no-op and must not overwrite its earlier deltas.
    change_id: str = field(default_factory=new_load_id)

    def read(self, table: Table, reach: int = 0) -> DataFrame:
        df = self.warehouse.read(table, bookkeeping=True)
        scan_days = _expand_days(self.days - self.quiet_days, reach)
        lookup_filter = date_in_days(
            table.day, _expand_days(self.quiet_days, reach) - scan_days
        ) & isin_with_pushdown("userid", self.stragglers)
        # Use two scans, since a single scan cannot push the user filter down to Parquet for only some days.
        return approx_semi_join(
            df.filter(date_in_days(table.day, scan_days)).union(
                df.filter(lookup_filter)
            ),
            self.key,
            self.touched,
        )

    def entries(
        self, ledger: Table, reach: int = 0
    ) -> AbstractContextManager[DataFrame]:
        return stored(self.read(ledger, reach))

    def update(
        self, table: Table, entries: DataFrame, aggregate: Aggregator, days: Set[int]
    ) -> None:
        deltas_df = _to_signed_deltas(table, aggregate(entries), 1).union(
            _to_signed_deltas(table, aggregate(self._earlier(entries)), -1)
        )
        self.warehouse.append(table, net_changes(table, deltas_df), self.change_id)

    def contenders(
        self, table: Table, ranking_table: Table, days: Set[int]
    ) -> DataFrame:
        """Return rows that are already ranked or were changed. Loads only increase counts, so no others can qualify."""
        key = xxhash64(*(name for name in table.columns if name != table.signed))
        ranked_df = self.warehouse.read_days(ranking_table, days)
        changed_df = self.warehouse.read_loads(table, {self.change_id})
        deltas_df = self.warehouse.read(table, bookkeeping=True).filter(
            date_in_days(table.day, days)
        )
        return net_changes(
            table,
            filter_by_keys(
                deltas_df, key, ranked_df.select(key).union(changed_df.select(key))
            ),
        )

    def totals(
        self,
        table: Table,
        entries: DataFrame,
        aggregate: Aggregator,
        count_cols: Sequence[str],
    ) -> DataFrame:
        retractions_df = aggregate(self._earlier(entries)).withColumns(
            {name: -col(name) for name in count_cols}
        )
        combined_df = union_all(
            [
                self.warehouse.read_days(table, self.days),
                retractions_df,
                aggregate(entries),
            ]
        )
        grouped = combined_df.groupBy(
            *(name for name in table.columns if name not in count_cols)
        )
        return grouped.agg(*(F.sum(name).alias(name) for name in count_cols))

    def _earlier(self, entries: DataFrame) -> DataFrame:
        return entries.filter(~col(LOAD_ID).isin(self.load_id, self.change_id))


def _expand_days(days: Set[int], reach: int) -> set[int]:
    return {day + offset for day in days for offset in range(-reach, reach + 1)}


def _to_signed_deltas(table: Table, rows: DataFrame, sign: int) -> DataFrame:
    """Convert rows of a signed table to deltas: additions if `sign` is 1, retractions if it is -1."""
    amount = lit(1) if table.signed == CHANGE else col(table.signed)
    return rows.select(*table.columns).withColumn(table.signed, sign * amount)


@contextmanager
def recorded(
    warehouse: Warehouse,
    ledger: Table,
    summaries: Sequence[Table],
    rows: DataFrame,
    load_id: str | None,
    per: Sequence[Column | str] = (),
) -> Iterator[RefreshScope]:
    """Append a delivery to a ledger, partitioned by the UTC date of `ts`, and yield the scope to refresh.

    The `with` block must update the `summaries`. The scope normally covers the delivery's users, narrowed by the `per`
    columns to entries that can affect the same counts. A missing summary is created and rebuilt from the whole ledger.
    """
    signed_tables = [table for table in summaries if table.signed]
    if outdated_tables := [
        table.name
        for table in signed_tables
        if warehouse.definition(table).signed != table.signed
    ]:
        raise ValueError(
            f"Not stored as changes: {', '.join(outdated_tables)}. Drop them; the next delivery rebuilds them"
        )
    load_id = load_id or new_load_id()
    warehouse.create(ledger)
    existing_partitions = warehouse.partitions(ledger)
    existing_loads = {partition[LOAD_ID] for partition in existing_partitions}
    pending_loads = (
        warehouse.pending_loads(ledger)
        if all(map(warehouse.exists, summaries))
        else existing_loads
    )
    warehouse.note_pending(ledger, pending_loads | {load_id})
    warehouse.create(*summaries)
    entries_df = exclude_purged_users(
        warehouse, rows.filter(is_valid_epoch_millis()), "userid"
    ).withColumn(ledger.day, utc_date("ts"))
    warehouse.append(ledger, entries_df.select(*ledger.columns), load_id)
    partitions = existing_partitions + warehouse.partitions(ledger)
    days = {
        _to_epoch_day(partition[ledger.day])
        for partition in partitions
        if partition[LOAD_ID] in pending_loads | {load_id}
    }
    if pending_loads or load_id in existing_loads or not existing_loads:
        yield RefreshScope(warehouse, days)
    else:
        # Hashing makes the key null-safe, and a collision only brings extra rows into scope.
        key = xxhash64("userid", *per)
        load_df = warehouse.read_loads(ledger, {load_id})
        with stored(load_df.select(key.alias("key")).distinct()) as affected_keys_df:
            yield LoadRefreshScope(
                warehouse,
                days,
                load_id,
                key,
                affected_keys_df,
                *_find_low_traffic_days(load_df, ledger.day),
            )
    warehouse.note_pending(ledger, set())
    for table in (ledger, *signed_tables):
        _compact_small_loads(warehouse, table)


def _find_low_traffic_days(
    load_df: DataFrame, day: str
) -> tuple[set[int], set[int | None]]:
    """Return the load's days with the fewest users, and those users' ids, up to MAX_LOOKUPS users in total."""
    user_counts = (
        load_df.select(unix_date(day).alias(day), "userid")
        .distinct()
        .groupBy(day)
        .count()
        .collect()
    )
    sorted_counts = sorted(
        (user_count, epoch_day) for epoch_day, user_count in user_counts
    )
    running_totals = itertools.accumulate(user_count for user_count, _ in sorted_counts)
    days = {
        epoch_day
        for (_, epoch_day), total in zip(sorted_counts, running_totals, strict=True)
        if total <= MAX_LOOKUPS
    }
    return days, {
        row.userid
        for row in load_df.filter(date_in_days(day, days))
        .select("userid")
        .distinct()
        .collect()
    }


def _compact_small_loads(warehouse: Warehouse, table: Table) -> None:
    """Compact the smaller loads of each day with more than MAX_LOADS_PER_DAY, to keep the partition count bounded."""
    loads_per_day = Counter(
        partition[table.day] for partition in warehouse.partitions(table)
    )
    load_sizes: dict[str, dict[str, int]] = {
        day: {} for day, count in loads_per_day.items() if count > MAX_LOADS_PER_DAY
    }
    if not load_sizes:
        return
    fragmented_df = warehouse.read(table, bookkeeping=True).filter(
        date_in_days(table.day, set(map(_to_epoch_day, load_sizes)))
    )
    for day, load, count in (
        fragmented_df.groupBy(col(table.day).cast("string"), LOAD_ID).count().collect()
    ):
        load_sizes[day][load] = count
    selected_partitions = [
        {table.day: day, LOAD_ID: load}
        for day in load_sizes
        for load in select_loads_to_compact(load_sizes[day])
    ]
    selected_df = fragmented_df.filter(in_partitions(table, selected_partitions))
    compacted_df = (
        net_changes(table, selected_df)
        if table.signed
        else selected_df.drop(LOAD_ID).distinct()
    )
    warehouse.rewrite(
        table, selected_partitions, compacted_df.withColumn(LOAD_ID, lit(new_load_id()))
    )


def select_loads_to_compact(row_counts: Mapping[str, int]) -> list[str]:
    """Select a day's loads to compact, skipping the largest while it has more rows than all smaller loads combined.

    This size-tiered policy doubles the size of a row's load on each rewrite, so late rows never cause a large day to be
    copied. At most half of MAX_LOADS_PER_DAY loads are skipped, which leaves room for later deliveries.
    """
    loads = sorted(row_counts, key=lambda load: (row_counts[load], load))
    for _ in range(MAX_LOADS_PER_DAY // 2):
        if row_counts[loads[-1]] > sum(row_counts[load] for load in loads[:-1]):
            loads.pop()
    return loads


def _get_partitions_for_days(
    warehouse: Warehouse, table: Table, days: Set[int]
) -> list[Partition]:
    return [
        partition
        for partition in warehouse.partitions(table)
        if _to_epoch_day(partition[table.day]) in days
    ]


def _to_epoch_day(day: str) -> int:
    return midnight_millis(date.fromisoformat(day)) // DAY_MS


def refresh_daily_plays(
    warehouse: Warehouse, events: DataFrame, load_id: str | None = None
) -> set[int]:
    """Refresh `daily_plays` (distinct plays and listeners per day and artist) and return the refreshed days."""
    plays_df = star.filter_plays(events)
    group_cols = ["play_date", "artist"]
    with recorded(
        warehouse, DAILY_PLAYS_LEDGER, [DAILY_PLAYS], plays_df, load_id, group_cols
    ) as scope:
        summarize_days(scope)
    return scope.days


def summarize_days(scope: RefreshScope, clearing: Set[int] = frozenset()) -> None:
    def aggregate_plays(entries: DataFrame) -> DataFrame:
        grouped = (
            entries.select(*DAILY_PLAYS_LEDGER.columns)
            .distinct()
            .groupBy("play_date", "artist")
        )
        return grouped.agg(
            F.count("*").alias("plays"), count_distinct("userid").alias("listeners")
        )

    with scope.entries(DAILY_PLAYS_LEDGER) as entries:
        summary_df = scope.totals(
            DAILY_PLAYS, entries, aggregate_plays, ["plays", "listeners"]
        )
        scope.warehouse.replace_days(DAILY_PLAYS, summary_df, clearing)
