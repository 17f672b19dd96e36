"""Tests for versioned publishing of the star schema and for the load history. The corrupted records are synthetic."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import Observation

from playmart import Warehouse, cli
from playmart.maintenance import loads
from playmart.plans import etl, history, publishing, staging
from playmart.schemas import SONGS, STAGING_TABLES, STAR_TABLES, USERS, Table
from playmart.sources.journal import Journal
from tests.support.compare import assert_rows, to_tuples
from tests.support.raw_files import (
    SINGLE_LOAD_ROW_COUNTS,
    counts,
    make_request_json,
    write,
)
from tests.support.stops import warehouse_path, in_new_session, stopping

FIRST_LOAD_ROW_COUNTS = [3, 2, 2, 1, 3]


def count_star_rows(star: publishing.PublishedStar) -> list[int]:
    return [
        star.spark.sql(f"SELECT * FROM {star.database}.{table.name}").count()
        for table in STAR_TABLES
    ]


def stage_user_events(
    warehouse: Warehouse, raw_files: etl.RawFiles, user_id: int
) -> None:
    write(
        Path(raw_files.logs, f"{user_id}.json"),
        make_request_json(user_id, 100 + user_id, "One"),
    )
    staging.load_events(
        warehouse, f"{raw_files.logs}/{user_id}.json", raw_files.manifest
    )


def test_publish_is_atomic_when_writer_crashes(warehouse, raw, monkeypatch, capsys):
    with pytest.raises(LookupError):
        publishing.open_star(warehouse)
    etl.run_etl(warehouse, raw, tables=STAGING_TABLES)
    assert publishing.publish_star(warehouse) == 1
    star_v1 = publishing.open_star(warehouse)
    stage_user_events(warehouse, raw, 3)
    with stopping(
        monkeypatch,
        Warehouse,
        "mark_finished",
        lambda table, _: table == publishing.VERSION_TABLES[USERS],
    ):
        publishing.publish_star(warehouse)
    assert count_star_rows(publishing.open_star(warehouse)) == FIRST_LOAD_ROW_COUNTS

    # Staging changes between the crash and the retry, so the facts already written are stale.
    stage_user_events(warehouse, raw, 4)
    committed = []
    with stopping(monkeypatch, Journal, "add"):
        publishing.publish_star(warehouse, after_commit=committed.append)
    assert count_star_rows(publishing.open_star(warehouse)) == FIRST_LOAD_ROW_COUNTS
    assert [
        publishing.publish_star(warehouse, version, committed.append)
        for version in (None, 2, 1)
    ] == [2, 2, 1]
    assert committed == list(STAR_TABLES) and (
        star_v1.version,
        count_star_rows(star_v1),
    ) == (1, FIRST_LOAD_ROW_COUNTS)

    reopened = in_new_session(warehouse)
    assert count_star_rows(publishing.open_star(reopened)) == [5, 4, 2, 1, 5]
    assert count_star_rows(publishing.open_star(reopened, 1)) == FIRST_LOAD_ROW_COUNTS
    with pytest.raises(ValueError, match="current"):
        publishing.release_version(reopened, 2)
    for args in (
        ["release", "1"],
        ["release", "1"],
        ["report", "--source", "published"],
    ):
        cli.main([*args, "--warehouse", reopened.location])
    assert "|Ava     |5 " in capsys.readouterr().out and not list(
        warehouse_path(reopened).rglob("load_id=v1")
    )
    with pytest.raises(LookupError):
        publishing.open_star(reopened, 1)


def test_load_history_matches_table_row_counts(warehouse, raw, monkeypatch):
    etl.run_etl(warehouse, raw, "z-first")
    with stopping(
        monkeypatch, Warehouse, "mark_finished", lambda table, _: table == SONGS
    ):
        etl.run_etl(warehouse, raw, "resumed")
    with pytest.raises(staging.BadRecordError):
        etl.run_etl(warehouse, raw, "a-strict", strict=True)
    etl.run_etl(warehouse, raw, "resumed")
    two_load_counts = counts(warehouse)

    warehouse = in_new_session(warehouse)
    history_df = history.get_load_history(warehouse)
    assert all("_journals" in name for name in history_df.inputFiles())
    expected = []
    for name, row_count in SINGLE_LOAD_ROW_COUNTS.items():
        rejected_count = int("staging" in name)
        strict_status = "failed" if name == "staging_events" else "skipped"
        expected += [
            (1, name, "loaded", row_count, rejected_count, row_count),
            (
                2,
                name,
                "loaded",
                two_load_counts[name] - row_count,
                rejected_count,
                two_load_counts[name],
            ),
            (3, name, strict_status, 0, None, two_load_counts[name]),
        ]
    assert_rows(
        history_df.drop("generation", "load_id", "error", "recorded_at"), expected
    )
    assert history_df.filter("recorded_at IS NULL").isEmpty()

    loads.undo_load(warehouse, "z-first")
    totals_df = (
        history.get_load_history(warehouse)
        .filter("load_no = 3")
        .select("table_name", "rows_total")
    )
    assert dict(to_tuples(totals_df)) == counts(warehouse) != two_load_counts


def test_retried_task_does_not_double_count_rows(spark, configure, warehouse):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})

    def fail_first_attempt(batches):
        for i, batch in enumerate(batches):
            if i == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            yield batch

    table = Table("numbers", {"id": "bigint"})
    counter = Observation()
    warehouse.create(table)
    warehouse.append(
        table,
        spark.range(1_000, numPartitions=2).mapInArrow(fail_first_attempt, "id long"),
        counter=counter,
    )
    assert counter.get["rows"] == warehouse.read(table).count() == 1_000
