"""Tests for combinations of reloads, undos, replays and purges. All records, including corrupt ones, are synthetic."""

import json
import os
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart import Warehouse, cli
from playmart.maintenance import archive, cleanup, loads
from playmart.plans import etl, history, incremental, upkeep
from playmart.schemas import (
    QUARANTINE,
    SONGPLAYS,
    STAGING_EVENTS,
    USERS,
    WAREHOUSE_TABLES,
)
from playmart.sources.manifest import LOG_KEYS, paths_from_keys
from tests.support.compare import assert_rows, to_tuples
from tests.support.raw_files import make_request_json, write
from tests.support.stops import stopping


def too_wide(line: str) -> str:
    return json.dumps({**json.loads(line), "gender": "other"})


def replay(warehouse: Warehouse) -> str:
    return loads.replay_quarantine(
        warehouse,
        loads.with_column_widths(STAGING_EVENTS, gender=5),
        paths_from_keys(LOG_KEYS),
    )


def test_reload_interrupted_twice_matches_full_load_of_current_files(
    spark, warehouse, raw, tmp_path, monkeypatch
):
    logs_dir = Path(raw.logs)
    songs_dir = Path(raw.songs)
    null_ts_line = json.dumps(
        {**json.loads(make_request_json(6, 0, "One")), "ts": None}
    )
    write(
        logs_dir / "same.json",
        make_request_json(5, 200_000, "One")
        + "\n"
        + make_request_json(5, 200_001, "Two"),
    )
    write(
        logs_dir / "gone.json",
        "\n".join(
            [
                make_request_json(1, 1, "One"),
                make_request_json(6, 90_000, "One"),
                null_ts_line,
                "{bad",
            ]
        ),
    )
    write(songs_dir / "no id.json", json.dumps({"artist_name": "Ava", "title": "One"}))
    incremental.reload_files(warehouse, raw)
    initial_facts = to_tuples(warehouse.read(SONGPLAYS))

    os.utime(logs_dir / "same.json", (0, 0))
    write(
        logs_dir / "2025/01/b.json",
        "\n".join(
            [
                make_request_json(2, 3, "One"),
                "{cut elsewhere",
                make_request_json(2, 4, "Three"),
            ]
        ),
    )
    write(
        songs_dir / "_late/three.json",
        json.dumps({"artist_name": "Ava", "song_id": "S3", "title": "Three"}),
    )
    for path in (
        logs_dir / "gone.json",
        songs_dir / "two.json",
        songs_dir / "no id.json",
    ):
        path.unlink()
    with stopping(
        monkeypatch, Warehouse, "rewrite", lambda table, *_: table == QUARANTINE
    ):
        incremental.reload_files(warehouse, raw)
    with stopping(
        monkeypatch, Warehouse, "rewrite", lambda table, *_: table == SONGPLAYS
    ):
        incremental.reload_files(warehouse, raw)
    incremental.reload_files(warehouse, raw)

    expected_warehouse = Warehouse(spark, str(tmp_path / "whole"))
    etl.run_etl(expected_warehouse, raw)
    for table in (*WAREHOUSE_TABLES, QUARANTINE):
        assert_rows(
            warehouse.read(table).drop(SONGPLAYS.key),
            to_tuples(expected_warehouse.read(table).drop(SONGPLAYS.key)),
        )
    id_by_fact = {fact[1:]: fact[0] for fact in to_tuples(warehouse.read(SONGPLAYS))}
    retained = [fact for fact in initial_facts if fact[1:] in id_by_fact]
    assert (
        len(retained) == 3
        and all(id_by_fact[fact[1:]] == fact[0] for fact in retained)
        and len(set(id_by_fact.values())) == 4
    )
    staged_df = warehouse.read(STAGING_EVENTS, bookkeeping=True)
    assert (
        staged_df.filter("userid IN (1, 5)").select("load_id").distinct().count() == 1
    )

    tables = (*WAREHOUSE_TABLES, QUARANTINE, incremental.LOADED_FILES)
    revisions = list(map(warehouse.revisions, tables))
    source_args = ["--logs", raw.logs, "--manifest", raw.manifest, "--songs", raw.songs]
    cli.main(["reload", "--verify", "--warehouse", warehouse.location, *source_args])
    assert list(map(warehouse.revisions, tables)) == revisions


def test_replay_ignores_dry_runs_and_pre_reset_loads_and_is_undone_with_source_load(
    warehouse, raw
):
    write(Path(raw.logs, "wide.json"), too_wide(make_request_json(9, 9, "One")))
    for load_id in ("before", "after"):
        etl.reset_warehouse(warehouse)
        etl.run_etl(warehouse, raw, load_id, tables=[STAGING_EVENTS])
    source_args = ["--logs", raw.logs, "--manifest", raw.manifest, "--songs", raw.songs]
    cli.main(["check", "--warehouse", warehouse.location, *source_args])
    with pytest.raises(ValueError, match="undo those instead"):
        loads.undo_load(warehouse, replay(warehouse))
    assert warehouse.read(STAGING_EVENTS).filter("userid = 9").count() == 1
    assert_rows(
        loads.get_replayable_records(warehouse).select("record"), [("{cut off",)]
    )
    loads.undo_load(warehouse, "after")
    assert (
        warehouse.read(STAGING_EVENTS).isEmpty()
        and loads.get_replayable_records(warehouse).isEmpty()
    )


def test_purged_user_is_removed_from_all_files_and_not_reloaded(
    warehouse, raw, tmp_path
):
    def run_cli(*args: str) -> None:
        cli.main([*args, "--warehouse", warehouse.location])

    def find_tables_containing_user() -> set[str]:
        paths = (
            path
            for path in tmp_path.rglob("*.parquet")
            if "purged_users" not in str(path)
        )
        matching_paths = (
            path
            for path in paths
            if "987654321" in str(pq.ParquetFile(path).read().to_pylist())
        )
        return {path.relative_to(tmp_path).parts[1] for path in matching_paths}

    user_lines = [
        make_request_json(987_654_321, *args)
        for args in [(-90_000, "One"), (7, None, "CloseAccount"), (8, "Two")]
    ]
    write(
        Path(raw.logs, "closing.json"),
        "\n".join([*user_lines, too_wide(user_lines[0])]),
    )
    source_args = ["--logs", raw.logs, "--manifest", raw.manifest, "--songs", raw.songs]
    run_cli("load-new", *source_args)
    for command in ("publish", "update-reports", "export-listeners"):
        run_cli(command)
    run_cli(
        "archive",
        "staging_events",
        "2024-12-24",
        "--archive",
        str(tmp_path / "archive"),
    )
    assert len(find_tables_containing_user()) >= 12
    run_cli("purge")
    assert find_tables_containing_user() == set()
    write(
        Path(raw.logs, "again.json"),
        "\n".join(
            [user_lines[2], too_wide(user_lines[2]), make_request_json(3, 20, "One")]
        ),
    )
    run_cli("load-new", *source_args)
    assert find_tables_containing_user() == set()
    assert_rows(warehouse.read(USERS).select("user_id"), [(1,), (2,), (3,)])


def test_archived_rows_block_reload_and_undo_but_not_load_recovery(
    warehouse, raw, tmp_path, monkeypatch
):
    first_load_id = incremental.load_new_files(warehouse, raw)
    archive.archive_rows(
        warehouse, str(tmp_path / "archive"), STAGING_EVENTS, date(2025, 1, 1)
    )
    Path(raw.logs, "2024/12/a.json").unlink()
    for job in (
        lambda: incremental.reload_files(warehouse, raw),
        lambda: loads.undo_load(warehouse, first_load_id),
    ):
        with pytest.raises(archive.ArchivedRowsError):
            job()
    write(Path(raw.logs, "new.json"), make_request_json(3, 9, "One"))
    with stopping(
        monkeypatch,
        Warehouse,
        "mark_finished",
        lambda table, _: table == incremental.LOADED_FILES,
    ):
        incremental.load_new_files(warehouse, raw)
    last_load_id = incremental.load_new_files(warehouse, raw)
    assert [
        warehouse.read(table).count() for table in (STAGING_EVENTS, SONGPLAYS, USERS)
    ] == [1, 4, 3]
    history_df = history.get_load_history(warehouse).filter(
        "table_name = 'staging_events' AND status = 'loaded'"
    )
    assert_rows(
        history_df.select("load_id", "rows_written", "rows_total"),
        [(first_load_id, 4, 4), (last_load_id, 1, 5)],
    )


class StagingModel:
    """In-memory reference model of staging. Each job method runs the real job and updates the expected rows."""

    def __init__(self, warehouse: Warehouse, raw_files: etl.RawFiles, seed: int):
        self.warehouse = warehouse
        self.draw = random.Random(seed)
        self.raw = etl.RawFiles(
            f"{raw_files.logs}-of-model", raw_files.manifest, raw_files.songs
        )
        self.landed = {}
        self.staged = {}
        self.refused = {}
        self.staged_by = {}
        self.erased, self.seconds = set(), iter(self.draw.sample(range(400_000), 1_000))

    def _land(self, file_name: str) -> None:
        def make_random_event(page: str) -> dict:
            title = self.draw.choice(["One", "Two", "Unlisted"])
            return json.loads(
                make_request_json(
                    self.draw.randrange(9), next(self.seconds), title, page
                )
            )

        self.landed[file_name] = [
            make_random_event(page)
            for page in ["NextSong"] * 8 + ["Home", "CloseAccount"]
        ]
        self.landed[file_name][0]["gender"] = "other"
        write(
            Path(self.raw.logs, file_name),
            "\n".join(map(json.dumps, self.landed[file_name])),
        )

    def _stage(self, file_names: set[str], load_id: str | None) -> None:
        for name in file_names:
            self.refused[name], self.staged[name] = (
                self.landed[name][:1],
                self.landed[name][1:],
            )
            self.staged_by[name] = load_id

    def _forget(self, file_names: set[str]) -> None:
        for name in file_names & self.staged.keys():
            del self.staged[name], self.refused[name], self.staged_by[name]

    def load_new(self) -> None:
        self._land(f"{next(self.seconds)}.json")
        self._stage(
            self.landed.keys() - self.staged.keys(),
            incremental.load_new_files(self.warehouse, self.raw),
        )

    def reload(self) -> None:
        self._land(changed_file := self.draw.choice(list(self.landed)))
        load_id = incremental.reload_files(self.warehouse, self.raw)
        self._stage(self.landed.keys() - self.staged.keys() | {changed_file}, load_id)

    def undo(self) -> None:
        """Run a new load and undo it. The first load is never undone because it also loaded the catalog."""
        self.load_new()
        loads.undo_load(
            self.warehouse, latest_load_id := list(self.staged_by.values())[-1]
        )
        self._forget(
            {
                name
                for name, load_id in self.staged_by.items()
                if load_id == latest_load_id
            }
        )

    def replay(self) -> None:
        replay(self.warehouse)
        upkeep.update_star(self.warehouse)
        for name in self.staged:
            self.staged[name], self.refused[name] = (
                self.staged[name] + self.refused[name],
                [],
            )

    def purge(self) -> None:
        cleanup.purge_closed_accounts(self.warehouse)
        self.erased |= {
            user for user, _, page, _ in self.requests() if page == "CloseAccount"
        }

    def reset(self) -> None:
        etl.reset_warehouse(self.warehouse)
        self._forget(set(self.staged))
        self.load_new()

    def requests(self) -> list[tuple]:
        rows = [
            (int(r["userId"]), r["ts"], r["page"], r["song"])
            for records in self.staged.values()
            for r in records
        ]
        return [row for row in rows if row[0] not in self.erased]

    def check(self) -> None:
        requests = self.requests()
        read = self.warehouse.read
        assert_rows(
            read(STAGING_EVENTS).select("userid", "ts", "page", "song"), requests
        )
        song_ids = {"One": "S1", "Two": "S2"}
        expected_facts = [
            (user, song_ids[song])
            for user, _, page, song in requests
            if page == "NextSong" and song in song_ids
        ]
        assert_rows(read(SONGPLAYS).select("user_id", "song_id"), expected_facts)
        assert read(SONGPLAYS).select(SONGPLAYS.key).distinct().count() == len(
            expected_facts
        )
        last_pages = {user: page for user, _, page, _ in sorted(requests)}
        assert_rows(
            read(USERS).select("user_id"),
            [(user,) for user, page in last_pages.items() if page == "NextSong"],
        )


def test_random_job_sequence_matches_reference_model(warehouse, raw):
    model = StagingModel(warehouse, raw, seed=4)
    jobs = [
        model.load_new,
        model.reload,
        model.undo,
        model.replay,
        model.purge,
        model.reset,
    ]
    for job in [model.load_new, *model.draw.sample(jobs, len(jobs))]:
        job()
        model.check()
