"""Test that the cost of late-arriving data scales with the change: a ledger lookup and a few summary delta rows."""

import dataclasses
import random
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit, sequence, shuffle

from playmart import Warehouse
from playmart.functions.numbers import isin_with_pushdown
from playmart.maintenance import ledger
from playmart.schemas import Table
from playmart.streaming import timelines
from playmart.streaming.timelines import LISTENING_SESSIONS, cut_listening_sessions
from tests.support.plans import sum_metric, steps
from tests.support.snapshots import day, make_df, make_play, write_snapshot

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
NOON = datetime(2024, 12, 27, 12)


def list_table_files(warehouse: Warehouse, table: Table) -> set[str]:
    return set(warehouse.read(table).inputFiles())


def test_late_events_use_key_lookup_while_high_volume_day_is_scanned(
    spark, warehouse, configure
):
    def make_bulk_plays(num_listeners: int, offset_ms: int):
        user_ids = explode(shuffle(sequence(lit(1).cast("bigint"), lit(num_listeners))))
        return make_df(spark, "app_log", [make_play(0, offset_ms)]).withColumn(
            "userid", user_ids
        )

    with ledger.recorded(
        warehouse, timelines.SESSION_LEDGER, [], make_bulk_plays(600_000, 0), "first"
    ):
        pass
    configure({"spark.sql.adaptive.enabled": "false"})
    batch_df = make_bulk_plays(5_000, 9 * DAY).union(
        make_df(spark, "app_log", [make_play(123, 5), make_play(456_789, 5)])
    )
    with ledger.recorded(
        warehouse, timelines.SESSION_LEDGER, [], batch_df, "second"
    ) as scope:
        entries_df = scope.read(timelines.SESSION_LEDGER)
        assert scope.stragglers == {123, 456_789}
        assert sum_metric(steps(entries_df, "Scan"), "numOutputRows") < 600_000 / 10
        assert entries_df.count() == 5_000 + 3 + 1


@given(
    st.lists(
        st.integers(0, 40).map(lambda exponent: 3**exponent), min_size=17, max_size=17
    )
)
def test_compaction_selects_smallest_loads_and_leaves_headroom(counts):
    load_sizes = {f"load-{index}": count for index, count in enumerate(counts)}
    selected_loads = ledger.select_loads_to_compact(load_sizes)
    assert len(selected_loads) > ledger.MAX_LOADS_PER_DAY // 2
    assert all(
        load_sizes[load] > sum(map(load_sizes.get, selected_loads))
        for load in load_sizes.keys() - set(selected_loads)
    )


def test_isin_with_pushdown_matches_exactly_the_given_values(spark):
    ids = [None, -(2**63), 2**63 - 1, *range(-300, 300)]
    df = spark.createDataFrame([(value,) for value in ids], "id long")
    for values in (
        set(),
        {None},
        set(ids[1:3]),
        {None, *random.Random(1).sample(ids, 200)},
    ):
        assert {
            row.id for row in df.filter(isin_with_pushdown("id", values)).collect()
        } == values
