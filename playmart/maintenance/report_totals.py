"""Incrementally maintain the group totals of the three standard reports from changes to the star schema.

A name's total is a sum of products: its dimension rows for a key, times that key's facts for a song, times the song's
dimension rows. Each factor is stored as append-only signed counts (weights). The delta of a product follows from the
deltas of its factors, d(AB) = dA * B_after + A_before * dB, so every join has a delta on one side.

An update detects changes by checking which loads of the star tables were added, removed or rewritten. It can therefore
run after any job (load, rollback, reload, purge or reset) and never scans the facts of an unchanged load.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, map_from_arrays

from playmart.functions.numbers import total
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.plans.reports import first_rows
from playmart.schemas import ARTISTS, LOAD_ID, SONGPLAYS, SONGS, USERS, Layout, Table
from playmart.sources.warehouse import Warehouse, batch_load_id

JOURNAL_TOPIC = "reports"
LISTENERS = "top_listeners"
ARTIST_NAMES = "top_artists"
LEVELS = "subscription_mix"
MAX_LOADS = 32

SOURCE_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS)
# `key` is a listener id or an artist id. A group's label is the concatenation of `first` and `last`.
KEY_SCHEMA = {"report": "string", "key": "string"}
NAME = {"first": "string", "last": "string"}
WEIGHT_SCHEMA = {"weight": "bigint"}
SONG_ROWS = Table("report_song_rows", {"song_id": "string", **WEIGHT_SCHEMA})
NAME_ROWS = Table("report_name_rows", {**KEY_SCHEMA, **NAME, **WEIGHT_SCHEMA})
FACT_ROWS = Table(
    "report_fact_rows",
    {**KEY_SCHEMA, "song_id": "string", "fact_load": "string", **WEIGHT_SCHEMA},
    layout=Layout(sorted_by=("report", "fact_load", "song_id")),
)
REPORT_PLAYS = Table("report_plays", {**KEY_SCHEMA, **WEIGHT_SCHEMA})
# A user with a null id is not `counted`, but its level still appears as a group.
REPORT_TOTALS = Table(
    "report_totals", {"report": "string", **NAME, "counted": "boolean", **WEIGHT_SCHEMA}
)
STATE_TABLES = (SONG_ROWS, NAME_ROWS, FACT_ROWS, REPORT_PLAYS, REPORT_TOTALS)
# Facts deleted from loads that still exist, keyed by each load's revisions before and after the delete.
REMOVED_FACTS = Table(
    "removed_facts",
    {
        "user_id": "bigint",
        "artist_id": "string",
        "song_id": "string",
        "fact_load": "string",
    },
)

Revisions = dict[str, dict[str, str]]


def update_reports(warehouse: Warehouse) -> None:
    """Bring the stored totals up to date with the star tables. Nothing is written if those are unchanged.

    An update is committed only once its journal entry exists, so after a crash readers still see the previous totals.
    """
    warehouse.create(*SOURCE_TABLES, *STATE_TABLES, REMOVED_FACTS)
    journal = warehouse.journal(JOURNAL_TOPIC)
    current_revisions = {
        table.name: warehouse.revisions(table) for table in SOURCE_TABLES
    }
    update = _IncrementalUpdate(
        warehouse,
        _get_next_update_id(warehouse),
        journal.last().get("revisions", dict.fromkeys(current_revisions, {})),
        current_revisions,
    )
    for table in STATE_TABLES:
        warehouse.remove_loads(table, {update.load_id})
    if update.seen != current_revisions:
        update.count_star_rows()
        update.multiply()
        journal.add(revisions=current_revisions)
    warehouse.remove_loads(REMOVED_FACTS, warehouse.loads(REMOVED_FACTS))
    if any(len(warehouse.loads(table)) > MAX_LOADS for table in STATE_TABLES):
        compact_reports(warehouse)


def compact_reports(warehouse: Warehouse) -> None:
    """Sum the signed counts of all updates, physically removing rows whose weights net to zero."""
    for table in STATE_TABLES:
        warehouse.remove_loads(table, {_get_next_update_id(warehouse)})
        warehouse.compact(table, lambda df: _sum_weights(df.drop(LOAD_ID)))


def has_materialized_reports(warehouse: Warehouse) -> bool:
    return warehouse.exists(REPORT_TOTALS)


def read_group_totals(warehouse: Warehouse) -> DataFrame:
    """Return each group's `report`, `label` and `total` as of the last update, reading only the stored totals."""
    committed_deltas = warehouse.read(REPORT_TOTALS, bookkeeping=True).filter(
        col(LOAD_ID) != _get_next_update_id(warehouse)
    )
    groups = committed_deltas.groupBy("report", *NAME).agg(
        F.sum("weight").alias("rows"), total("weight", col("counted")).alias("total")
    )
    return groups.filter("rows > 0").select(
        "report", concat(*NAME).alias("label"), "total"
    )


def read_materialized_reports(warehouse: Warehouse) -> DataFrame:
    """Return the first ten rows of each report as of the last update, without reading the star schema."""
    return first_rows(read_group_totals(warehouse))


@contextmanager
def removing_facts(warehouse: Warehouse, facts: DataFrame) -> Iterator[None]:
    """Record the facts that the enclosed block deletes, so the next update need not recount the affected loads.

    `facts` must be a materialized copy of exactly the deleted rows, including `load_id`. If a crash loses the record,
    those loads are simply recounted.
    """
    old_revisions = (
        warehouse.revisions(SONGPLAYS) if has_materialized_reports(warehouse) else {}
    )
    yield
    new_revisions = warehouse.revisions(SONGPLAYS) if old_revisions else {}
    if rewrite_ids := {
        load: _format_rewrite_id(old_revisions[load], new_revisions[load])
        for load in new_revisions
        if old_revisions[load] != new_revisions[load]
    }:
        rewrite_id = map_from_arrays(
            lit(list(rewrite_ids)), lit(list(rewrite_ids.values()))
        )[col("fact_load")]
        deleted_facts = facts.filter(
            col(LOAD_ID).isin(list(rewrite_ids))
        ).withColumnRenamed(LOAD_ID, "fact_load")
        warehouse.append_loads(
            REMOVED_FACTS, deleted_facts.withColumn(LOAD_ID, rewrite_id)
        )


def _format_rewrite_id(old_revision: str, new_revision: str | None) -> str:
    return f"{old_revision}.{new_revision}"


def _get_next_update_id(warehouse: Warehouse) -> str:
    return batch_load_id(JOURNAL_TOPIC, len(warehouse.journal(JOURNAL_TOPIC)))


@dataclass(frozen=True)
class _IncrementalUpdate:
    """An update from the last processed star revisions (`seen`) to the current ones (`now`), under one load id."""

    warehouse: Warehouse
    load_id: str
    seen: Revisions
    now: Revisions

    def count_star_rows(self) -> None:
        previous_names = self.before(NAME_ROWS)
        is_artist_report = col("report") == ARTIST_NAMES
        user_deltas = self._dimension_change(
            USERS, _to_user_rows, previous_names.filter(~is_artist_report)
        )
        artist_deltas = self._dimension_change(
            ARTISTS, _to_artist_rows, previous_names.filter(is_artist_report)
        )
        self._write(NAME_ROWS, user_deltas + artist_deltas)
        self._write(
            SONG_ROWS,
            self._dimension_change(SONGS, _to_song_rows, self.before(SONG_ROWS)),
        )
        self._write(FACT_ROWS, self._fact_change())

    def multiply(self) -> None:
        song_delta = self.change(SONG_ROWS)
        previous_facts = self.before(FACT_ROWS)
        play_deltas = [
            _join_weighted(self.change(FACT_ROWS), self.after(SONG_ROWS), ["song_id"])
        ]
        # Most changed songs are new. Checking the smaller per-artist counts first avoids scanning the per-listener ones.
        if not _join_weighted(
            previous_facts.filter(col("report") == ARTIST_NAMES),
            song_delta,
            ["song_id"],
        ).isEmpty():
            play_deltas.append(_join_weighted(previous_facts, song_delta, ["song_id"]))
        self._write(REPORT_PLAYS, play_deltas)

        name_delta = self.change(NAME_ROWS)
        deltas = [
            _join_weighted(name_delta, self.after(REPORT_PLAYS), list(KEY_SCHEMA)),
            _join_weighted(
                self.before(NAME_ROWS), self.change(REPORT_PLAYS), list(KEY_SCHEMA)
            ),
            name_delta.filter(col("report") == LEVELS),
        ]
        self._write(
            REPORT_TOTALS,
            [delta.withColumn("counted", col("key").isNotNull()) for delta in deltas],
        )

    def before(self, table: Table) -> DataFrame:
        return (
            self.warehouse.read(table, bookkeeping=True)
            .filter(col(LOAD_ID) != self.load_id)
            .drop(LOAD_ID)
        )

    def change(self, table: Table) -> DataFrame:
        return self.warehouse.read_loads(table, {self.load_id}).drop(LOAD_ID)

    def after(self, table: Table) -> DataFrame:
        return self.warehouse.read(table)

    def _write(self, table: Table, deltas: Sequence[DataFrame]) -> None:
        if deltas:
            self.warehouse.append(
                table,
                _sum_weights(
                    union_all(delta.select(*table.columns) for delta in deltas)
                ),
                self.load_id,
            )

    def _dimension_change(
        self,
        source: Table,
        to_weighted_rows: Callable[[DataFrame], DataFrame],
        previous_counts: DataFrame,
    ) -> list[DataFrame]:
        """Return a dimension's deltas: its new loads if it only had appends, else all rows minus `previous_counts`."""
        old_revisions = self.seen[source.name]
        new_revisions = self.now[source.name]
        if old_revisions == new_revisions:
            return []
        if old_revisions.items() <= new_revisions.items():
            return [
                to_weighted_rows(
                    self.warehouse.read_loads(
                        source, new_revisions.keys() - old_revisions.keys()
                    )
                )
            ]
        return [
            to_weighted_rows(self.warehouse.read(source)),
            _negate_weights(previous_counts),
        ]

    def _fact_change(self) -> list[DataFrame]:
        old_revisions = self.seen[SONGPLAYS.name]
        new_revisions = self.now[SONGPLAYS.name]
        recorded_rewrites = self.warehouse.loads(REMOVED_FACTS)
        rewrite_ids = {
            load: rewrite_id
            for load in old_revisions
            if (
                rewrite_id := _format_rewrite_id(
                    old_revisions[load], new_revisions.get(load)
                )
            )
            in recorded_rewrites
        }
        changed_loads = {
            load for load, _ in old_revisions.items() ^ new_revisions.items()
        } - rewrite_ids.keys()
        deltas = []
        if loads_to_add := changed_loads & new_revisions.keys():
            facts = self.warehouse.read_loads(SONGPLAYS, loads_to_add)
            deltas.append(_to_fact_rows(facts.withColumnRenamed(LOAD_ID, "fact_load")))
        if loads_to_retract := changed_loads & old_revisions.keys():
            deltas.append(
                _negate_weights(
                    self.before(FACT_ROWS).filter(
                        col("fact_load").isin(sorted(loads_to_retract))
                    )
                )
            )
        if rewrite_ids:
            deltas.append(
                _negate_weights(
                    _to_fact_rows(
                        self.warehouse.read_loads(
                            REMOVED_FACTS, set(rewrite_ids.values())
                        )
                    )
                )
            )
        return deltas


def _to_song_rows(songs: DataFrame) -> DataFrame:
    return songs.selectExpr("song_id", "1L AS weight")


def _to_user_rows(users: DataFrame) -> DataFrame:
    unpivot_expr = f"stack(2, '{LISTENERS}', first_name, last_name, '{LEVELS}', level, '') AS (report, first, last)"
    return users.selectExpr(unpivot_expr, "string(user_id) AS key", "1L AS weight")


def _to_artist_rows(artists: DataFrame) -> DataFrame:
    return artists.selectExpr(
        f"'{ARTIST_NAMES}' AS report",
        "artist_id AS key",
        "name AS first",
        "'' AS last",
        "1L AS weight",
    )


def _to_fact_rows(facts: DataFrame) -> DataFrame:
    unpivot_expr = f"stack(2, '{LISTENERS}', string(user_id), '{ARTIST_NAMES}', artist_id) AS (report, key)"
    return facts.selectExpr(unpivot_expr, "song_id", "fact_load", "1L AS weight")


def _negate_weights(df: DataFrame) -> DataFrame:
    return df.withColumn("weight", -col("weight"))


def _sum_weights(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(*df.drop("weight").columns)
        .agg(F.sum("weight").alias("weight"))
        .filter("weight <> 0")
    )


def _join_weighted(df: DataFrame, factors: DataFrame, on: list[str]) -> DataFrame:
    """Join and multiply the weights. `factors` has at most one row per key and update, while `df` may be skewed."""
    joined = lookup_join(
        df, factors.withColumnRenamed("weight", "factor"), on, heat_from=df
    )
    return joined.withColumn("weight", col("weight") * col("factor"))
