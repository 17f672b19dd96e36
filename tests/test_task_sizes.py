"""Tests that larger logs are joined in more tasks rather than bigger ones, and that output tables compress well."""

import pyarrow.parquet as pq
import pytest

from playmart import session
from playmart.operators.matches import distinct_join
from playmart.plans import publishing, star
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, TIME
from tests.support import made_up
from tests.support.traffic import rows_shuffled, stages_run

NUM_PLAYS = 20_000


@pytest.fixture
def long_log(spark, configure, monkeypatch):
    """Return enough plays for 20 tasks, with the session set to a single shuffle partition."""
    configure(made_up.NO_BROADCASTS | {"spark.sql.shuffle.partitions": "1"})
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"})
    monkeypatch.setattr(session, "ROWS_PER_TASK", NUM_PLAYS // 20)
    return made_up.generate_plays(spark, NUM_PLAYS)


def read_file_metadata(df):
    return [pq.read_metadata(path.removeprefix("file://")) for path in df.inputFiles()]


def assert_written_by_many_tasks(facts_df):
    row_counts = [metadata.num_rows for metadata in read_file_metadata(facts_df)]
    assert (
        sum(row_counts)
        == facts_df.select(SONGPLAYS.key).distinct().count()
        == NUM_PLAYS
    )
    assert max(row_counts) < 0.6 * NUM_PLAYS


def test_append_splits_large_log_across_tasks(spark, warehouse, long_log):
    warehouse.create(SONGPLAYS)
    star.append_table(warehouse, SONGPLAYS, long_log, made_up.catalog(spark))
    assert_written_by_many_tasks(warehouse.read(SONGPLAYS))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_large_lookup_is_shuffled_once_for_check_and_once_for_join(spark, configure):
    configure(made_up.NO_BROADCASTS)
    lookup_df = spark.range(10_000).selectExpr(
        "string(id) AS key", "string(-id) AS value"
    )
    df = spark.range(10).selectExpr("string(id) AS key", "id")
    with stages_run(spark) as stages:
        assert len(distinct_join(df, lookup_df, ["key"], heat_from=df).collect()) == 10
    assert rows_shuffled(stages) < 2.1 * 10_000


def test_consecutive_timestamps_compress_to_under_one_byte_per_row(spark, warehouse):
    warehouse.create(TIME)
    warehouse.append(
        TIME,
        star.build_time_dim(made_up.generate_plays(spark, NUM_PLAYS))
        .coalesce(1)
        .sortWithinPartitions(TIME.key),
    )
    [metadata] = read_file_metadata(warehouse.read(TIME))
    assert metadata.row_group(0).num_rows == NUM_PLAYS
    assert metadata.row_group(0).column(0).total_compressed_size < NUM_PLAYS


def test_refresh_splits_large_log_across_tasks(spark, warehouse, long_log):
    star.refresh_star(warehouse, long_log, made_up.catalog(spark))
    assert_written_by_many_tasks(warehouse.read(SONGPLAYS))


def test_publish_splits_large_log_across_tasks(spark, warehouse, long_log):
    warehouse.create(STAGING_EVENTS, STAGING_SONGS)
    warehouse.append(STAGING_EVENTS, long_log)
    warehouse.append(STAGING_SONGS, made_up.catalog(spark))
    publishing.publish_star(warehouse, 1)
    assert_written_by_many_tasks(publishing.open_star(warehouse).read(SONGPLAYS))
