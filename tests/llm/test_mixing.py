import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from playmart.llm import mixing, queries
from playmart.llm.tables import read_table
from tests.llm import plain
from tests.support.compare import assert_rows, to_tuples

DOCUMENT_SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def test_thresholds_match_full_sort_and_copies_are_monotonic_in_budget(spark):
    rng = random.Random(1)
    rows = [
        (
            i,
            "hot" if i % 3 else rng.choice(["a", "b", None, "unweighted"]),
            rng.randrange(50),
        )
        for i in range(30_000)
    ]
    rows += [(-1, "tiny", 9), (-2, "blank", 0)]
    weights = {
        "hot": 3.0,
        "a": 1.0,
        "b": 0.5,
        None: 1.0,
        "tiny": 5.0,
        "blank": 1.0,
        "absent": 9.0,
    }
    budgets = [0.2, 0.9, 1.5, 5.0]
    doc_sizes_df = spark.createDataFrame(rows, DOCUMENT_SIZES_SCHEMA)
    plan = mixing.plan_mix(
        doc_sizes_df,
        spark.createDataFrame(list(weights.items()), WEIGHTS_SCHEMA),
        budgets,
    )
    mixed_df = mixing.apply_mix(doc_sizes_df, plan).select(
        "budget", "row.*", "target", "copies"
    )
    sorted_rows = to_tuples(
        mixed_df.orderBy(shiftrightunsigned(xxhash64("doc_id", lit(0)), 4))
    )
    source_sizes, previous_copies = Counter(), {}
    for _, source, size in rows:
        source_sizes[source] += size
    for budget in budgets:
        targets = plain.mix_targets(source_sizes, weights, budget, 2)
        cumulative_sizes = Counter()
        for _, doc_id, source, size, target, copies in (
            row for row in sorted_rows if row[0] == budget
        ):
            assert target == pytest.approx(targets[source])
            if size:
                epochs, remainder = divmod(target, source_sizes[source])
                assert copies == epochs + (
                    cumulative_sizes[source] + size / 2 <= remainder
                )
                assert previous_copies.get(doc_id, 0) <= copies <= 2
            cumulative_sizes[source] += size
            previous_copies[doc_id] = copies


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x\u00a0y\x0bz ", "B"),
        (4, "w " * 200_000, None),
        (5, "p q", "é"),
        (5, "p q", "é"),
        (None, "r", ""),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).selectExpr("*", "7 AS size", "8 AS budget")
    doc_sizes_df = mixing.count_document_words(docs_df)
    assert_rows(
        doc_sizes_df,
        [
            (doc_id, source, len(plain.split_words(text)))
            for doc_id, text, source in rows
        ],
    )
    assert_rows(
        mixing.assign_round_robin_weights(doc_sizes_df, [5, 2, 1]),
        [("", 5), ("B", 2), ("a", 1), ("é", 5), (None, 2)],
    )
    mixed_df = mixing.apply_mix(docs_df, queries.mix_plan(doc_sizes_df)).filter(
        "length(row.text) > 0"
    )
    assert_rows(
        mixed_df.select("row.doc_id", "row.budget", "copies"),
        [(3, 8, 2), (4, 8, 1), (5, 8, 2), (5, 8, 2), (None, 8, 2)],
    )


def test_sample_mix_approximates_targets_regardless_of_partitioning(
    spark, sample, configure
):
    result = to_tuples(queries.source_mix(spark, sample))
    documents = read_table(spark, sample, "documents").collect()
    assert {row[0]: row[1] for row in result} == {
        row.doc_id: len(plain.split_words(row.text)) for row in documents
    }
    sizes = {row[6]: row[2] for row in result}
    targets = plain.mix_targets(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))},
        1.5,
        2,
    )
    for source, target in targets.items():
        source_rows = [row for row in result if row[6] == source]
        assert source_rows[0][3] == pytest.approx(target)
        assert (
            abs(sum(row[4] for row in source_rows) - target)
            <= max(row[1] for row in source_rows) / 2
        )
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_rows(queries.source_mix(spark, sample), result)


def test_empty_input_returns_no_rows(spark):
    doc_sizes_df = spark.createDataFrame([], DOCUMENT_SIZES_SCHEMA)
    assert (
        mixing.apply_mix(doc_sizes_df, queries.mix_plan(doc_sizes_df)).collect() == []
    )
