"""Tests for how log cleanup is partitioned across tasks."""

from playmart import session
from playmart.maintenance import cleanup
from tests.support import made_up
from tests.support.traffic import stages_run


def test_cleanup_task_count_scales_with_log_size(
    spark, configure, monkeypatch, warehouse
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100, raising=False)
    events_df = made_up.generate_plays(spark, 1_000)
    with stages_run(spark) as stages:
        cleanup.write_clean_log(warehouse, events_df.union(events_df))
    assert [stage.tasks for stage in stages if stage.rows_written] == [20]
    assert warehouse.read(cleanup.CLEAN_LOG).filter("copies = 2").count() == 1_000
    assert session.get_shuffle_partitions(spark) == 8
