import hashlib
import random

import pytest

from playmart.llm import queries, recurrence
from playmart.llm.substring_dedup import (
    PERIODS,
    difference_cover,
    remove_duplicate_substrings,
)
from playmart.llm.tables import read_table
from tests.llm import plain
from tests.llm.plain import DOCUMENTS_SCHEMA, random_words
from tests.support.compare import assert_rows, to_tuples

RESULT_COLUMNS = ["doc_id", "n_words", "n_removed", "text"]


@pytest.mark.parametrize("period", PERIODS)
def test_difference_cover_is_small_and_covers_every_gap(period):
    cover = difference_cover(period)
    assert len(cover) ** 2 < 2 * period
    for gap in range(period):
        assert any(
            shift in cover and (shift + gap) % period in cover
            for shift in range(period)
        )


def test_removes_full_window_at_every_alignment_but_keeps_shorter_matches(spark):
    rows = []
    for case, (first_offset, second_offset, length) in enumerate(
        (a, b, n) for a in range(13) for b in range(13) for n in (19, 20)
    ):
        passage = random_words(length, case)
        rows += [
            (
                2 * case + n,
                " ".join([f"{case}.{n}.{i}" for i in range(offset)] + passage),
            )
            for n, offset in enumerate((first_offset, second_offset))
        ]
    actual = to_tuples(
        remove_duplicate_substrings(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
        ).select(RESULT_COLUMNS)
    )
    assert_rows(actual, plain.remove_repeated_substrings(rows))
    assert sum(row[2] for row in actual) == 13 * 13 * 20


def test_handles_edge_case_rows(spark):
    passage = " ".join(random_words(30, 1))
    long_doc_words = random_words(300_000, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n "),
        (-4, f"é\t{passage}\r\n"),
        (5, passage.upper()),
        (6, "x " * 100),
    ]
    rows += [
        (7, " ".join(long_doc_words + long_doc_words[5:500])),
        (8, f"a {passage} b {passage} c"),
        (9, "solo " * 20),
        (9, "solo " * 20),
    ]
    documents_df = spark.createDataFrame(
        [*rows, (None, passage)], DOCUMENTS_SCHEMA
    ).selectExpr("*", "1 AS places", "2 AS owner")
    result_df = remove_duplicate_substrings(documents_df)
    assert_rows(
        result_df.select(RESULT_COLUMNS), plain.remove_repeated_substrings(rows)
    )
    assert [tuple(span) for span in result_df.filter("doc_id = 8").first().removed] == [
        (1, 31),
        (32, 62),
    ]


@pytest.mark.parametrize("window", [1, 5, 12, 50])
def test_deduplicates_frequent_passages_across_chunks_and_partitions(
    spark, monkeypatch, window
):
    monkeypatch.setattr(recurrence, "ENTRIES_PER_CHUNK", 100)
    rng = random.Random(window)
    source_words = random_words(200, 1)
    passage_pairs = (
        [
            source_words[start : start + rng.randrange(90)]
            for start in rng.sample(range(150), 2)
        ]
        for _ in range(300)
    )
    rows = [
        (rng.randrange(10**12), " ".join([*prefix, *random_words(3, i, 5), *suffix]))
        for i, (prefix, suffix) in enumerate(passage_pairs)
    ]
    result_df = remove_duplicate_substrings(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), window
    )
    assert_rows(
        result_df.select(RESULT_COLUMNS), plain.remove_repeated_substrings(rows, window)
    )


def test_sample_matches_brute_force(spark, sample):
    expected = plain.remove_repeated_substrings(
        to_tuples(read_table(spark, sample, "documents").select("doc_id", "text"))
    )
    expected_hashed = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert_rows(queries.repeated_passages(spark, sample), expected_hashed)


def test_handles_empty_input(spark):
    assert (
        remove_duplicate_substrings(
            spark.createDataFrame([], DOCUMENTS_SCHEMA)
        ).collect()
        == []
    )
