"""Shuffle volume tests for building the fact table when the catalog is too large to broadcast."""

from playmart.maintenance import layouts
from playmart.operators import codes
from playmart.operators.frames import union_all
from playmart.plans import publishing, star
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS
from tests.support import made_up
from tests.support.compare import assert_rows, to_tuples
from tests.support.plans import steps
from tests.support.traffic import bytes_shuffled, rows_shuffled, stages_run


def test_repeated_client_strings_are_not_shuffled_with_each_play(spark, configure):
    configure(made_up.NO_BROADCASTS)
    events_df = made_up.generate_plays(spark, 40_000, useragent=made_up.LONG_CLIENT_SQL)
    with stages_run(spark) as stages:
        assert star.build_facts(events_df, made_up.catalog(spark)).count() == 40_000
    assert bytes_shuffled(stages) < 40_000 * 200


def test_strings_missing_from_dictionary_produce_same_facts(
    spark, configure, monkeypatch
):
    string_template = "element_at(array(NULL, '', 'a', 'A', '0', repeat('x', 300), string(id)), int(id % {}) + 1)"
    fixed_columns = {
        "ts": "0",
        "userid": "1",
        "sessionid": "1",
        "artist": "'Artist 1'",
        "song": "'Song 1'",
    }
    events_df = made_up.generate_plays(
        spark,
        600,
        location=string_template.format(7),
        useragent=string_template.format(6),
        **fixed_columns,
    )
    expected = (
        star.match_plays(events_df, made_up.catalog(spark))
        .select(*star.get_fact_columns())
        .distinct()
        .collect()
    )
    configure(made_up.NO_BROADCASTS)
    monkeypatch.setattr(codes, "MAX_CODES", 2)
    actual = star.build_facts(events_df, made_up.catalog(spark)).collect()
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_append_dictionary_encodes_client_strings(spark, configure, warehouse):
    configure(made_up.NO_BROADCASTS)
    warehouse.create(SONGPLAYS)
    events_df = made_up.generate_plays(spark, 40_000, useragent=made_up.LONG_CLIENT_SQL)
    with stages_run(spark) as stages:
        star.append_table(
            warehouse, SONGPLAYS, events_df.union(events_df), made_up.catalog(spark)
        )
    assert bytes_shuffled(stages) < 80_000 * 200
    assert (
        warehouse.read(SONGPLAYS).filter("length(user_agent) = 256").count() == 40_000
    )


def test_refresh_dictionary_encodes_client_strings(spark, configure, warehouse):
    configure(made_up.NO_BROADCASTS)
    events_df = made_up.generate_plays(spark, 40_000, useragent=made_up.LONG_CLIENT_SQL)
    with stages_run(spark) as stages:
        star.refresh_star(warehouse, events_df, made_up.catalog(spark))
    assert bytes_shuffled(stages) < 40_000 * 250
    assert (
        warehouse.read(SONGPLAYS).filter("length(user_agent) = 256").count() == 40_000
    )


def test_publish_dictionary_encodes_client_strings(spark, configure, warehouse):
    configure(made_up.NO_BROADCASTS)
    warehouse.create(STAGING_EVENTS, STAGING_SONGS)
    warehouse.append(
        STAGING_EVENTS,
        made_up.generate_plays(spark, 40_000, useragent=made_up.LONG_CLIENT_SQL),
    )
    warehouse.append(STAGING_SONGS, made_up.catalog(spark))
    with stages_run(spark) as stages:
        publishing.publish_star(warehouse, 1)
    assert bytes_shuffled(stages) < 40_000 * 250
    assert (
        publishing.open_star(warehouse)
        .read(SONGPLAYS)
        .filter("length(user_agent) = 256")
        .count()
        == 40_000
    )


def test_join_with_bucketed_catalog_dictionary_encodes_client_strings(
    spark, configure, warehouse
):
    configure(made_up.NO_BROADCASTS)
    layouts.set_layout(
        warehouse, STAGING_SONGS, layouts.get_standard_layout(STAGING_SONGS)
    )
    warehouse.append(STAGING_SONGS, made_up.catalog(spark))
    events_df = made_up.generate_plays(spark, 40_000, useragent=made_up.LONG_CLIENT_SQL)
    with stages_run(spark) as stages:
        assert (
            star.build_facts(events_df, warehouse.read(STAGING_SONGS)).count() == 40_000
        )
    assert bytes_shuffled(stages) < 40_000 * 250


def test_refresh_shuffles_each_long_title_once_per_task(spark, configure, warehouse):
    configure(made_up.NO_BROADCASTS | {"spark.sql.shuffle.partitions": "2"})
    title_template = "concat(sha2(string({0}), 512), sha2(string(-1 - {0}), 512))"
    events_df = made_up.generate_plays(
        spark, 40_000, artist="'Artist'", song=title_template.format("id % 500")
    )
    id_exprs = [f"(id + {offset})" for offset in range(0, 500, 50)]
    catalog_dfs = [
        made_up.catalog(
            spark,
            artist_name="'Artist'",
            title=title_template.format(expr),
            song_id=expr,
        )
        for expr in id_exprs
    ]
    with stages_run(spark) as stages:
        star.refresh_star(warehouse, events_df, union_all(catalog_dfs))
    assert bytes_shuffled(stages) < 40_000 * 100
    assert warehouse.read(SONGPLAYS).count() == 40_000


def test_publish_reshuffles_only_facts_of_retitled_song(spark, configure, warehouse):
    configure(made_up.NO_BROADCASTS)
    warehouse.create(STAGING_EVENTS, STAGING_SONGS)
    events_df = made_up.generate_plays(
        spark, 20_000, ts=str(made_up.NOON_MS), sessionid="id"
    )
    retitled_events_df = made_up.generate_plays(
        spark, 20_000, ts=str(made_up.NOON_MS), sessionid="id", song="'Song One'"
    )
    warehouse.append(
        STAGING_EVENTS,
        events_df.union(retitled_events_df.filter("artist = 'Artist 1'")),
    )
    retitled_song_df = made_up.catalog(spark, title="'Song One'").filter(
        "song_id = 'S1'"
    )
    warehouse.append(STAGING_SONGS, made_up.catalog(spark).union(retitled_song_df))
    warehouse.append(
        STAGING_EVENTS,
        made_up.generate_plays(
            spark, 100, ts=str(made_up.NOON_MS + 1), page="'Logout'"
        ),
    )
    with stages_run(spark) as stages:
        publishing.publish_star(warehouse, 1)
    assert rows_shuffled(stages) < 6_000
    assert publishing.open_star(warehouse).read(SONGPLAYS).count() == 20_000


def test_bucketed_catalog_is_not_shuffled_when_tasks_outnumber_buckets(
    spark, configure, warehouse
):
    configure(made_up.NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"})
    layouts.set_layout(
        warehouse, STAGING_SONGS, layouts.get_standard_layout(STAGING_SONGS, slices=4)
    )
    warehouse.append(STAGING_SONGS, made_up.catalog(spark))
    events_df = made_up.generate_plays(spark, 20_000)
    with stages_run(spark) as stages:
        facts_df = star.build_facts(events_df, warehouse.read(STAGING_SONGS))
        assert facts_df.count() == 20_000
    assert rows_shuffled(stages) < 4_000
    assert not any(
        STAGING_SONGS.name in node.toString() for node in steps(facts_df, "Exchange")
    )


def test_bucketed_event_and_fact_writes_dictionary_encode_client_strings(
    spark, configure, warehouse
):
    configure(made_up.NO_BROADCASTS)
    for table in (STAGING_EVENTS, SONGPLAYS):
        layouts.set_layout(
            warehouse, table, layouts.get_standard_layout(table, slices=4)
        )
    location_sql = "element_at(array(NULL, '', 'Town', string(id)), int(id % 4) + 1)"
    events_df = made_up.generate_plays(
        spark, 40_000, useragent=made_up.LONG_CLIENT_SQL, location=location_sql
    ).drop("log_date")
    with stages_run(spark) as stages:
        star.append_table(warehouse, SONGPLAYS, events_df, made_up.catalog(spark))
    assert max(stage.bytes_shuffled for stage in stages) < 40_000 * 100
    with stages_run(spark) as stages:
        warehouse.append(
            STAGING_EVENTS, events_df, texts=events_df.select(*star.CLIENT_COLUMNS)
        )
    assert max(stage.bytes_shuffled for stage in stages) < 40_000 * 100
    assert_rows(warehouse.read(STAGING_EVENTS), to_tuples(events_df))
    expected_df = star.match_plays(events_df, made_up.catalog(spark)).select(
        *star.get_fact_columns()
    )
    assert_rows(warehouse.read(SONGPLAYS).drop(SONGPLAYS.key), to_tuples(expected_df))


def test_join_with_small_catalog_buckets_does_not_sort_plays(
    spark, configure, warehouse
):
    configure(made_up.NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"})
    layouts.set_layout(
        warehouse, STAGING_SONGS, layouts.get_standard_layout(STAGING_SONGS, slices=4)
    )
    warehouse.append(STAGING_SONGS, made_up.catalog(spark))
    assert not steps(
        star.build_facts(
            made_up.generate_plays(spark, 1_000), warehouse.read(STAGING_SONGS)
        ),
        "Sort",
    )
