"""Shuffle volume tests for incremental updates to the fact table."""

from playmart.maintenance.facts import merge_new_facts
from playmart.operators.bloom import anti_join
from playmart.schemas import SONGPLAYS
from playmart.session import materialize
from tests.support import made_up
from tests.support.traffic import rows_shuffled, stages_run


def test_merging_small_batch_does_not_shuffle_existing_facts_for_same_day(
    spark, configure, warehouse
):
    warehouse.create(SONGPLAYS)
    merge_new_facts(
        warehouse, made_up.generate_plays(spark, 20_000), made_up.catalog(spark)
    )
    configure(made_up.NO_BROADCASTS)
    overlapping_df = made_up.generate_plays(
        spark, 200, level="if(id < 100, 'free', 'paid')"
    )
    with stages_run(spark) as stages:
        merge_new_facts(warehouse, overlapping_df, made_up.catalog(spark))
    assert rows_shuffled(stages) < 3_000
    assert warehouse.read(SONGPLAYS).count() == 20_100


def test_anti_join_shuffles_few_unmatched_rows(spark, configure):
    configure(made_up.NO_BROADCASTS)
    df = spark.range(20_000).selectExpr(
        "id", "struct(id AS number, if(id % 2 = 0, 'text', NULL) AS text) AS key"
    )
    keys_df = materialize(df.filter("id < 500").select("key"))
    with stages_run(spark) as stages:
        unmatched_rows = anti_join(df, keys_df).collect()
    assert sorted(row.id for row in unmatched_rows) == list(range(500, 20_000))
    assert rows_shuffled(stages) < 2_000
