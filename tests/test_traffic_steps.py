"""Shuffle volume tests for the joins in the listener report."""

from playmart.plans import steps
from tests.support import made_up
from tests.support.traffic import rows_shuffled, stages_run


def test_join_with_small_user_dimension_does_not_shuffle_facts(
    spark, configure, tmp_path
):
    made_up.generate_plays(spark, 40_000).write.parquet(
        str(tmp_path / "app_log.parquet")
    )
    made_up.catalog(spark).write.parquet(str(tmp_path / "song_catalog.parquet"))
    configure({"spark.sql.autoBroadcastJoinThreshold": "16KB"})
    with stages_run(spark) as stages:
        assert steps.facts_with_listeners(spark, str(tmp_path)).count() == 40_000
    # The facts are shuffled only once, for deduplication.
    assert rows_shuffled(stages) < 1.1 * 40_000


def test_song_join_does_not_shuffle_user_names_or_replicate_rare_songs(
    spark, configure, tmp_path
):
    track_columns = {"artist": "'Artist'", "song": "string(id % 10000)"}
    events_df = made_up.generate_plays(
        spark,
        20_000,
        firstname=made_up.LONG_CLIENT_SQL,
        userid="id % 199",
        **track_columns,
    )
    events_df.write.parquet(str(tmp_path / "app_log.parquet"))
    song_exprs = (
        "'Artist' AS artist_name",
        "string(id) AS title",
        "sha2(string(id), 256) AS song_id",
    )
    spark.range(10_000, numPartitions=1).selectExpr(*song_exprs).write.parquet(
        str(tmp_path / "song_catalog.parquet")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "100KB"})
    with stages_run(spark) as stages:
        rows = steps.facts_with_listeners(spark, str(tmp_path)).collect()
    assert len(rows) == 20_000 and {len(row.first_name) for row in rows} == {256}
    assert max(stage.bytes_shuffled for stage in stages) < 20_000 * 100
