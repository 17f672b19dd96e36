"""Shuffle volume tests for a redelivered batch."""

from playmart.streaming import windows
from tests.support import made_up
from tests.support.traffic import stages_run


def test_batch_aggregates_entries_twice_and_reaggregates_only_late_ones(
    spark, configure, warehouse
):
    configure(made_up.NO_BROADCASTS)
    events_df = made_up.generate_plays(
        spark, 20_000, log_date="if(id < 7, date '2024-12-09', date '2024-12-01')"
    )
    windows.count_hourly_plays(warehouse, events_df, "first")
    with stages_run(spark) as stages:
        windows.count_hourly_plays(warehouse, events_df, "again")
    # One shuffle writes the batch to the ledger; the other two compute the counts with and without it.
    assert sum(stage.rows_shuffled >= 20_000 for stage in stages) == 3
    assert warehouse.read(windows.LATE_PLAYS).count() == 7
    assert tuple(
        warehouse.read(windows.HOURLY_PLAYS)
        .groupBy()
        .sum("plays", "late_plays")
        .first()
    ) == (19_993, 7)
