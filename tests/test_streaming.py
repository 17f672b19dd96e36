"""Streaming results must match a single batch run, regardless of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from playmart.maintenance import ledger
from playmart.sources.warehouse import batch_load_id
from playmart.streaming import purge, timelines, windows
from tests.support.compare import assert_rows, select
from tests.support.snapshots import day, make_df, make_play

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
MIDNIGHT = datetime(2024, 12, 27)


def at(offset_ms: int) -> datetime:
    return MIDNIGHT + timedelta(milliseconds=offset_ms)


PARAMETRIZE_SUMMARY_JOBS = pytest.mark.parametrize(
    "job, table",
    [
        (windows.count_hourly_plays, windows.HOURLY_PLAYS),
        (windows.rank_trending_artists, windows.TRENDING),
        (timelines.cut_listening_sessions, timelines.LISTENING_SESSIONS),
        (timelines.match_advert_upgrades, timelines.ADVERT_UPGRADES),
    ],
    ids=["hourly", "trending", "sessions", "upgrades"],
)


def test_next_batch_recomputes_days_from_interrupted_batch(
    spark, warehouse, monkeypatch
):
    def fail_summary(scope):
        raise RuntimeError("stopped before the summary")

    ledger.refresh_daily_plays(warehouse, make_df(spark, "app_log", [make_play(1, 0)]))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped before"
    ):
        patch.setattr(ledger, "summarize_days", fail_summary)
        ledger.refresh_daily_plays(
            warehouse, make_df(spark, "app_log", [make_play(2, 0)])
        )
    ledger.refresh_daily_plays(
        warehouse, make_df(spark, "app_log", [make_play(3, DAY)])
    )
    assert_rows(
        warehouse.read(ledger.DAILY_PLAYS),
        [(day(0), "Ava", 2, 2), (day(1), "Ava", 1, 1)],
    )


def test_dropped_summary_table_is_rebuilt_from_ledger(spark, warehouse):
    ledger.refresh_daily_plays(
        warehouse, make_df(spark, "app_log", [make_play(1, 0), make_play(1, DAY)])
    )
    warehouse.drop(ledger.DAILY_PLAYS)
    ledger.refresh_daily_plays(
        warehouse, make_df(spark, "app_log", [make_play(2, DAY)])
    )
    assert_rows(
        warehouse.read(ledger.DAILY_PLAYS),
        [(day(0), "Ava", 1, 1), (day(1), "Ava", 2, 2)],
    )
