"""Shuffle volume tests for scoring listeners against the neighbor model."""

from collections import Counter

from playmart.learning.recommendations import (
    FIXED_POINT_SCALE,
    top_candidate_score_terms,
)
from tests.support.traffic import rows_shuffled, stages_run


def test_artist_scores_are_summed_per_listener_without_shuffle(spark):
    play_exprs = [
        "id div 4 AS userid",
        "(id div 4 + 5 * (id % 4)) % 20 AS rank",
        "4L AS plays",
    ]
    plays_df = spark.range(1_000 * 4).selectExpr(*play_exprs)
    edge_exprs = [
        "id div 60 AS src",
        "100 + id % 1190 AS dst",
        "1D / (2 + id % 60 * 20 + id div 60) AS affinity",
    ]
    model_df = spark.range(20 * 60).selectExpr(*edge_exprs)
    with stages_run(spark) as stages:
        score_rows = (
            top_candidate_score_terms(plays_df, model_df, 3)
            .groupBy("userid", "rank")
            .sum("term")
            .collect()
        )
    assert rows_shuffled(stages) < 1_000 * 4 * 60 / 3

    expected = [Counter() for _ in range(20)]
    actual = [Counter() for _ in range(1_000)]
    for src, dst, affinity in model_df.collect():
        for user in range(src % 5, 20, 5):
            expected[user][dst] += int(2 * affinity * FIXED_POINT_SCALE)
    for user, artist, score in score_rows:
        actual[user][artist] = score
    assert all(
        scores.most_common(3) == expected[user % 20].most_common(3)
        for user, scores in enumerate(actual)
    )
