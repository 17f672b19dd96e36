"""Shuffle volume tests for diffing two builds."""

from playmart.quality.builds import diff_rows
from tests.support import made_up
from tests.support.traffic import bytes_shuffled, stages_run


def test_diff_dictionary_encodes_low_cardinality_strings(spark):
    old_df, new_df = (
        spark.range(40_000, numPartitions=4).selectExpr(
            "nullif(id, -1) AS id", f"{client_sql} AS client"
        )
        for client_sql in (
            made_up.LONG_CLIENT_SQL,
            f"if(id = 5, NULL, if(id = 6, 'rare', {made_up.LONG_CLIENT_SQL}))",
        )
    )
    with stages_run(spark) as stages:
        diffs = diff_rows(old_df, new_df, ["id"], ["client"]).collect()
    assert sorted(map(tuple, diffs)) == [
        (5, "changed", 1, 1, "client"),
        (6, "changed", 1, 1, "client"),
    ]
    assert bytes_shuffled(stages) < 2 * 40_000 * 100
