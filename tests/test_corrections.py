"""Tests for incremental loads, rollback, quarantine replay and schema evolution. Corrupt records are synthetic."""

import json
from pathlib import Path

import pytest

from playmart import Warehouse, cli
from playmart.maintenance import facts as stored_facts
from playmart.maintenance import loads, queries
from playmart.plans import etl, incremental, inserts, staging
from playmart.plans.queries import strict_star_inserts
from playmart.schemas import (
    QUARANTINE,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_TABLES,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
)
from playmart.sources import files
from playmart.sources.manifest import LOG_KEYS, ManifestError, paths_from_keys
from tests.support.compare import assert_rows, to_tuples
from tests.support.raw_files import (
    SINGLE_LOAD_ROW_COUNTS,
    counts,
    make_request_json,
    write,
)
from tests.support.snapshots import write_snapshot
from tests.support.stops import stopping


def test_load_summary_counts_only_rejects_from_current_load(warehouse, raw):
    for _ in range(2):
        etl.reset_warehouse(warehouse)
        summary_df = etl.get_load_summary(
            warehouse,
            etl.run_etl(warehouse, raw, tables=STAGING_TABLES),
            STAGING_TABLES,
        )
        assert_rows(summary_df, [("staging_events", 4, 1), ("staging_songs", 2, 1)])


def test_clean_retry_clears_quarantined_records_from_first_attempt(warehouse, raw):
    warehouse.create(STAGING_EVENTS)
    staging.load_events(warehouse, raw.logs, raw.manifest, "nightly")
    write(Path(raw.logs, "2025/01/b.json"), make_request_json(2, 3, "One"))
    staging.load_events(warehouse, raw.logs, raw.manifest, "nightly")
    assert (
        warehouse.read(STAGING_EVENTS).count(),
        warehouse.read(QUARANTINE).count(),
    ) == (3, 0)


@pytest.mark.parametrize(
    "read", [files.read_lines, files.read_numbered_lines, files.read_whole_files]
)
def test_reads_hidden_data_files_and_skips_marker_files(spark, tmp_path, read):
    data_files = [
        "a.json",
        "_b.json",
        "_late/c.json",
        ".d.json",
        "_late/.x[1]/_e.json",
        "_k=v/f.json",
    ]
    for name in [
        *data_files,
        "_SUCCESS",
        "_temporary/0/g.json",
        "_late/.gone.json.crc",
    ]:
        write(tmp_path / name, name)
    rows = read(spark, str(tmp_path)).collect()
    assert sorted(row.record for row in rows) == sorted(data_files)
    assert all(
        row.path.endswith(row.record.rpartition("/")[2]) and tmp_path.name in row.path
        for row in rows
    )


def test_nanosecond_timestamp_is_treated_as_null_and_does_not_fail_loads(
    warehouse, raw, capsys
):
    write(
        Path(raw.logs, "n.json"),
        json.dumps(
            {
                **json.loads(make_request_json(3, 0, "One")),
                "ts": 1_737_000_000_000_000_000,
            }
        ),
    )
    cli.main(
        [
            "load",
            "--warehouse",
            warehouse.location,
            "--logs",
            raw.logs,
            "--manifest",
            raw.manifest,
            "--songs",
            raw.songs,
        ]
    )
    assert "which counts as null: 1" in capsys.readouterr().out
    reopened = Warehouse(warehouse.spark, warehouse.location)
    etl.run_etl(reopened, etl.RawFiles(raw.logs + "/2024", raw.manifest, raw.songs))
    assert [
        reopened.read(table).filter("start_time IS NULL").count()
        for table in (SONGPLAYS, TIME)
    ] == [2, 2]


def test_undo_load_leaves_other_loads_unchanged(warehouse, raw):
    etl.run_etl(warehouse, raw, "first")
    facts = to_tuples(warehouse.read(SONGPLAYS))
    etl.run_etl(warehouse, raw, "first-again")
    for load_name in ("first-again", "first-again", "unknown"):
        loads.undo_load(warehouse, load_name)
    assert (
        counts(warehouse) == SINGLE_LOAD_ROW_COUNTS
        and warehouse.read(QUARANTINE).count() == 2
    )
    assert_rows(warehouse.read(SONGPLAYS), facts)


@pytest.mark.parametrize(
    "stop_at", ["rewrite", "mark_finished"], ids=["before the commit", "after it"]
)
def test_replay_recovers_from_crash_without_data_loss_or_duplicates(
    warehouse, raw, monkeypatch, stop_at
):
    write(Path(raw.logs, "wide.json"), '{"gender": "other"}\n' * 2)
    warehouse.create(STAGING_EVENTS)
    staging.load_events(warehouse, raw.logs, raw.manifest)
    widened_table = loads.with_column_widths(STAGING_EVENTS, gender=5)
    with stopping(monkeypatch, Warehouse, stop_at):
        loads.replay_quarantine(warehouse, widened_table, paths_from_keys(LOG_KEYS))
    loads.replay_quarantine(warehouse, widened_table, paths_from_keys(LOG_KEYS))
    assert_rows(
        warehouse.read(STAGING_EVENTS).groupBy("gender").count(),
        [(None, 4), ("other", 2)],
    )
    assert_rows(warehouse.read(QUARANTINE).select("record"), [("{cut off",)])


def test_incremental_loads_match_full_load(
    spark, warehouse, raw, tmp_path, monkeypatch
):
    write(
        Path(raw.logs, "early.json"),
        make_request_json(4, 2, "Late") + "\n" + make_request_json(4, 9, None, "Home"),
    )
    incremental.load_new_files(warehouse, raw)
    initial_facts = set(to_tuples(warehouse.read(SONGPLAYS)))
    # Listener 1 gets a newer event. Listener 5's latest ts matches an earlier play that was not any listener's latest.
    write(
        Path(raw.logs, "_more.json"),
        "\n".join(
            [
                make_request_json(1, 50, None, "Home"),
                make_request_json(5, 1, None, "Home"),
                make_request_json(2, 3, "One"),
            ]
        ),
    )
    write(
        Path(raw.songs, "_late/x.json"),
        json.dumps({"artist_name": "Ava", "song_id": "S9", "title": "Late"}),
    )
    with stopping(
        monkeypatch,
        Warehouse,
        "mark_finished",
        lambda table, _: table == incremental.LOADED_FILES,
    ):
        incremental.load_new_files(warehouse, raw)
    assert (
        incremental.load_new_files(warehouse, raw)
        and incremental.load_new_files(warehouse, raw) is None
    )

    full_load_warehouse = Warehouse(spark, str(tmp_path / "whole"))
    etl.run_etl(full_load_warehouse, raw)
    for table in WAREHOUSE_TABLES:
        assert_rows(
            warehouse.read(table).drop(SONGPLAYS.key),
            to_tuples(full_load_warehouse.read(table).drop(SONGPLAYS.key)),
        )
    facts = to_tuples(warehouse.read(SONGPLAYS))
    assert initial_facts < set(facts) and len({row[0] for row in facts}) == len(facts)


def test_second_merge_builds_facts_from_new_load_only(warehouse, raw, monkeypatch):
    etl.run_etl(warehouse, raw, tables=STAGING_TABLES)
    incremental.merge_new_loads(warehouse)
    late_event = json.dumps(
        {**json.loads(make_request_json(1, 0, "Two")), "level": "paid"}
    )
    write(
        Path(raw.logs, "next/c.json"),
        late_event + "\n" + make_request_json(7, 9, "One"),
    )
    staging.load_events(warehouse, raw.logs + "/next", raw.manifest)
    input_counts = []
    original_merge = stored_facts.merge_new_facts

    def spy_merge(warehouse, events_df, *args):
        input_counts.append(events_df.count())
        original_merge(warehouse, events_df, *args)

    monkeypatch.setattr(stored_facts, "merge_new_facts", spy_merge)
    incremental.merge_new_loads(warehouse)
    assert input_counts == [2] and warehouse.read(SONGPLAYS).count() == 5
    assert_rows(
        warehouse.read(USERS).select("user_id", "level"),
        [(1, "free"), (2, "free"), (7, "free")],
    )


def test_added_columns_are_null_in_existing_rows_and_persist_across_sessions(
    spark, warehouse, raw
):
    warehouse.create(STAGING_EVENTS)
    staging.load_events(warehouse, raw.logs, raw.manifest)
    for _ in range(2):
        table = warehouse.add_columns(STAGING_EVENTS, {"build": "int"})
    with pytest.raises(ValueError, match="another type"):
        warehouse.add_columns(STAGING_EVENTS, {"build": "string"})
    with pytest.raises(ManifestError):
        staging.load_events(warehouse, raw.logs, raw.manifest)
    write(
        Path(raw.manifest),
        json.dumps({"jsonpaths": [f"$['{key}']" for key in (*LOG_KEYS, "build")]}),
    )
    write(Path(raw.logs, "next/c.json"), '{"build": 7}\n{"build": "seven"}')
    staging.load_events(warehouse, raw.logs + "/next", raw.manifest)
    warehouse.replace(STAGING_EVENTS, warehouse.read(STAGING_EVENTS, bookkeeping=True))
    new_path = Path(raw.logs).with_name("copy")
    Path(warehouse.location.removeprefix("file:")).rename(new_path)
    reopened = Warehouse(spark, str(new_path))
    assert reopened.definition(STAGING_EVENTS) == table
    assert_rows(reopened.read(table).groupBy("build").count(), [(None, 4), (7, 1)])


def test_insert_maps_columns_by_position_and_fails_atomically(spark, warehouse):
    warehouse.create(USERS)
    inserts.insert(
        warehouse,
        USERS,
        ["gender", "user_id"],
        spark.createDataFrame([("F", 1), (None, 2)], "a string, b long"),
    )
    with pytest.raises(inserts.ColumnWidthError, match="users.gender: 1 of 2"):
        inserts.insert(
            warehouse,
            USERS,
            ["gender"],
            spark.createDataFrame([("M",), ("é",)], "a string"),
        )
    assert_rows(
        warehouse.read(USERS), [(1, None, None, "F", None), (2, None, None, None, None)]
    )


@pytest.fixture
def raw_records(tmp_path) -> str:
    """A snapshot with valid, oversized and nested records in January, and valid and malformed records in February."""
    oversized_record = {**json.loads(make_request_json(2, 2, "One")), "gender": "other"}
    nested_record = {"location": {"town": "Bex"}}
    lines_by_path = {
        "log_data/2025/01/a.json": [
            make_request_json(1, 1, "One"),
            json.dumps(oversized_record),
            json.dumps(nested_record),
        ],
        "log_data/2025/02/2025-02-08.json": [
            '{"appBuild": 3, "device": {"kind": "tv"}}',
            "{cut",
        ],
    }
    log_lines = [
        {"path": path, "line_no": n, "line": line}
        for path in lines_by_path
        for n, line in enumerate(lines_by_path[path], 1)
    ]
    song_json = json.dumps(
        {"artist_id": "AR1", "artist_name": "Ava", "song_id": "S1", "title": "One"}
    )
    return write_snapshot(
        tmp_path,
        log_lines=log_lines,
        song_files=[{"path": "s.json", "body": song_json}],
    )


def test_replay_quarantine_report(spark, raw_records):
    report_df = queries.replay_quarantine(spark, raw_records).drop("table_name", "path")
    assert_rows(
        report_df,
        [(1, 1, 1, 3, 0, 26 + 31 + 3), (1, 0, 0, 1, 1, 0), (1, 0, 0, 1, 0, 11)],
    )


def test_undo_load_report(spark, raw_records):
    report_df = queries.undo_load(spark, raw_records)
    assert (
        report_df.count() == 24
        and report_df.filter(
            "rows_after <> if(load_name = 'b', 0, rows_before)"
        ).isEmpty()
    )
    rows_before_df = (
        report_df.filter("table_name IN ('staging_events', 'quarantine')")
        .groupBy("load_name")
        .sum("rows_before")
    )
    assert_rows(rows_before_df, [("a", 3), ("b", 5), ("c", 2)])


def test_staging_schema_migration_adds_new_columns(spark, raw_records):
    migrated_df = queries.migrate_staging_schema(spark, raw_records)
    assert_rows(
        migrated_df.select("userid", *migrated_df.columns[18:]),
        [(1, None, None), (None, 3, "tv")],
    )


def test_failed_insert_does_not_affect_other_tables(spark, raw_records):
    expected_loaded = [
        (table_name, row_count, 0, None, "loaded", row_count)
        for table_name, row_count in [
            ("songplays", 2),
            ("songs", 1),
            ("artists", 1),
            ("time", 2),
        ]
    ]
    assert_rows(
        strict_star_inserts(spark, raw_records),
        [("users", 2, 1, "gender", "failed", 0), *expected_loaded],
    )
