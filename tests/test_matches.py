"""Tests that a distinct join against a large lookup table matches a plain join while shuffling fewer rows."""

import pytest

from playmart.operators import matches
from playmart.plans import star
from playmart.schemas import SONGPLAYS
from tests.support import made_up
from tests.support.compare import assert_rows, to_tuples
from tests.support.traffic import rows_shuffled, stages_run


@pytest.mark.parametrize("gathered", [10_000, 150], ids=["no hot key", "hot keys"])
def test_distinct_join_matches_plain_join(spark, configure, monkeypatch, gathered):
    df = spark.range(6_000, numPartitions=5).selectExpr(
        "nullif(if(id % 3 = 0, id % 2, pmod(hash(id), 60)), 7) AS key",
        "nullif(id % 4, 0) AS number",
        "element_at(array(NULL, '', 'a', 'A', 'a '), int(pmod(hash(id, 1), 5)) + 1) AS text",
    )
    # Keys 1 to 9 share values with keys 41 to 49, including a null. Key 20 has two values, and every row is duplicated.
    exprs = (
        "nullif(if(id % 51 = 50, 20, id % 51), 8) AS key",
        "nullif(if(id % 51 = 0, -1, id % 51 % 40), 3) AS value",
    )
    lookup_df = spark.range(102, numPartitions=2).selectExpr(*exprs)
    expected = to_tuples(df.join(lookup_df, "key").drop("key").distinct())
    configure(made_up.NO_BROADCASTS)
    monkeypatch.setattr(matches, "MAX_GATHERED_ROWS", gathered)
    assert_rows(matches.distinct_join(df, lookup_df, ["key"], heat_from=df), expected)


def test_facts_preserve_seconds_at_timestamp_boundaries(spark, configure):
    times = "NULL, -1001, -1000, -999, 0, 999, 1000, -62135596800001, -62135596800000, 253402300799999, 253402300800000"
    events = made_up.generate_plays(
        spark,
        3_000,
        ts=f"element_at(array({times}), int(id % 11) + 1)",
        userid="1",
        sessionid="1",
    )
    catalog = made_up.catalog(spark)
    expected = (
        star.match_plays(events, catalog).select(*star.get_fact_columns()).distinct()
    )
    configure(made_up.NO_BROADCASTS)
    actual = star.build_facts(events, catalog)
    assert actual.schema.simpleString() == expected.schema.simpleString()
    assert actual.exceptAll(expected).isEmpty() and expected.exceptAll(actual).isEmpty()


def test_duplicate_staged_plays_are_grouped_by_track_before_shuffle(
    spark, configure, warehouse
):
    configure(made_up.NO_BROADCASTS)
    warehouse.create(SONGPLAYS)
    events = made_up.generate_plays(spark, 20_000)
    with stages_run(spark) as stages:
        star.append_table(
            warehouse, SONGPLAYS, events.union(events), made_up.catalog(spark)
        )
    assert rows_shuffled(stages) < 4_000
    assert warehouse.read(SONGPLAYS).count() == 20_000
