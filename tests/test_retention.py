"""Tests for archiving old rows and exporting per-listener data."""

import json
import math
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from playmart import Warehouse, cli
from playmart.functions.times import DAY_MS
from playmart.maintenance import archive, listener_data, loads, queries
from playmart.operators.numbering import with_row_number_per_key
from playmart.plans import star, upkeep
from playmart.schemas import SONGPLAYS, STAGING_EVENTS
from playmart.sources.journal import Journal
from tests.support.compare import assert_rows, to_tuples
from tests.support.snapshots import EPOCH, day, make_df, make_play, read_rows, make_song
from tests.support.stops import warehouse_path, stopping

DECEMBER = date(2024, 12, 1)


def test_interrupted_or_repeated_archive_and_restore_do_not_lose_or_duplicate_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    location = str(tmp_path / "archive")
    table = STAGING_EVENTS

    def get_live_and_archived_users() -> list[list[int]]:
        archived_df = archive.open_archive(warehouse, location).read(
            archive.archived(table)
        )
        return [
            sorted(user for [user] in to_tuples(df.select("userid")))
            for df in (warehouse.read(table), archived_df)
        ]

    def run_archive() -> None:
        archive.archive_rows(warehouse, location, table, day(0))

    warehouse.create(table)
    rows = [
        make_play(1, -40 * DAY_MS),
        make_play(2, -1),
        make_play(2, -1),
        make_play(3, 0),
        make_play(4, None),
        make_play(5, -(10**18)),
    ]
    warehouse.append(table, make_df(spark, "app_log", rows), "first")
    expected = to_tuples(warehouse.read(table, bookkeeping=True).filter("userid > 1"))
    with stopping(monkeypatch, Warehouse, "rewrite"):
        run_archive()
    assert get_live_and_archived_users() == [[1, 2, 2, 3, 4, 5], []]
    with stopping(
        monkeypatch,
        Journal,
        "add",
        lambda entries: all("move" not in entry for entry in entries.values()),
    ):
        run_archive()
    run_archive()
    assert get_live_and_archived_users() == [[3, 4, 5], [1, 2, 2]]

    warehouse.append(table, make_df(spark, "app_log", [make_play(6, -DAY_MS)]), "late")
    run_archive()
    assert get_live_and_archived_users() == [[3, 4, 5], [1, 2, 2, 6]]
    with pytest.raises(ValueError, match="Restore"):
        upkeep.record_pending_deletes(warehouse, table, warehouse.read(table))
    loads.undo_load(warehouse, "late")
    with stopping(
        monkeypatch,
        Warehouse,
        "drop_partitions",
        lambda _, partitions: bool(partitions),
    ):
        archive.restore_month(warehouse, location, table, DECEMBER)
    cli.main(
        [
            "restore",
            table.name,
            "2024-12",
            "--warehouse",
            warehouse.location,
            "--archive",
            location,
        ]
    )
    assert get_live_and_archived_users() == [[2, 2, 3, 4, 5], [1]]
    assert_rows(warehouse.read(table, bookkeeping=True), expected)


def test_new_facts_do_not_reuse_archived_ids(spark, warehouse, tmp_path):
    location = str(tmp_path / "archive")
    catalog_df = make_df(spark, "song_catalog", [make_song("S1")])
    warehouse.create(SONGPLAYS)
    star.append_table(
        warehouse,
        SONGPLAYS,
        make_df(spark, "app_log", [make_play(1, 0), make_play(2, 0)]),
        catalog_df,
    )
    archive.archive_rows(warehouse, location, SONGPLAYS, day(1))
    assert (
        not list(warehouse_path(warehouse).rglob("*.parquet"))
        and (tmp_path / "archive/songplays/month=2024-12-01").exists()
    )
    star.append_table(
        warehouse,
        SONGPLAYS,
        make_df(spark, "app_log", [make_play(3, 0), make_play(4, 0)]),
        catalog_df,
    )
    archive.restore_month(warehouse, location, SONGPLAYS, DECEMBER)
    assert warehouse.read(SONGPLAYS).select(SONGPLAYS.key).distinct().count() == 4


def to_json_value(value: object) -> object:
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    if isinstance(value, datetime):
        return value.isoformat(timespec="microseconds")
    return value.isoformat() if isinstance(value, date) else value


def millis(record: dict) -> int | None:
    start_time = record.get("start_time")
    return (
        round((datetime.fromisoformat(start_time) - EPOCH).total_seconds() * 1000)
        if start_time
        else record.get("ts")
    )


def test_export_contains_each_row_once_in_time_order(spark, snapshot):
    exported = defaultdict(list)
    expected = defaultdict(list)
    for part in (
        queries.export_listener_data(spark, snapshot).orderBy("part_no").collect()
    ):
        records, accumulated = (
            json.loads(part.document),
            exported[part.user_id, part.table_name],
        )
        timestamps = [ts for ts in map(millis, records) if ts is not None]
        assert (
            len(accumulated) == 1_000 * (part.part_no - 1)
            and 0 < len(records) == part.records <= 1_000
        )
        assert (part.first_ms, part.last_ms) == (
            min(timestamps, default=None),
            max(timestamps, default=None),
        )
        accumulated += records
    for table_name in ("app_log", "stored_songplays", "stored_users"):
        for row in read_rows(snapshot, table_name):
            if (user_id := row.get("userid", row.get("user_id"))) is not None:
                expected[user_id, table_name].append(
                    {column: to_json_value(value) for column, value in row.items()}
                )
    assert exported.keys() == expected.keys()
    for key, records in exported.items():
        assert Counter(map(repr, records)) == Counter(map(repr, expected[key]))
        timestamps = [-math.inf if ts is None else ts for ts in map(millis, records)]
        assert timestamps == sorted(timestamps)


def test_rerun_overwrites_export_and_documents_are_filtered_by_listener(
    spark, warehouse
):
    for plays in (
        [make_play(1, 0), make_play(3, 0)],
        [make_play(1, 2), make_play(2, 0), make_play(1, 1), make_play(1, None)],
    ):
        listener_data.export_listeners(
            warehouse, {"log": make_df(spark, "app_log", plays)}, part_rows=2
        )
    documents_df = listener_data.get_listener_documents(warehouse, 1)
    assert_rows(
        documents_df.select("user_id", "part_no", "records"), [(1, 1, 2), (1, 2, 1)]
    )
    assert listener_data.get_listener_documents(warehouse, 3).isEmpty()


def test_row_numbering_spreads_hot_key_across_tasks_despite_ties(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(40_000, numPartitions=16).selectExpr(
        "if(id % 4 > 0, 1, id + 2) AS user", "0 AS time"
    )
    hot_key_df = with_row_number_per_key(df, "number", ["user"], ["time"]).filter(
        "user = 1"
    )
    assert_rows(
        hot_key_df.agg(count_distinct("number"), F.min("number"), F.max("number")),
        [(30_000, 1, 30_000)],
    )
    assert (
        hot_key_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 10_000
    )
