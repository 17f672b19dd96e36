import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import jaccard_join, queries
from playmart.llm.jaccard_join import (
    SimilarityConfig,
    bit_sketch,
    count_common_shingles,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from playmart.llm.tables import read_table
from tests.llm import plain
from tests.llm.plain import DOCUMENTS_SCHEMA, random_words
from tests.support.compare import assert_rows, to_tuples


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    edited_words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        edited_words[position] = f"edit{seed}x{position}"
    return " ".join(edited_words)


def assign_doc_ids(texts: list) -> list[tuple]:
    ids = random.Random(0).sample(range(-50, 10 * len(texts)), len(texts))
    return list(zip(ids, texts, strict=True))


def test_clusters_match_brute_force_on_edge_cases(spark):
    chain_words = random_words(400, 1)
    long_words = random_words(60_000, 2)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "One two",
        "one\x0bTWO ",
        "one two three",
        "Ä b",
        "ä b",
        "a\u00a0b",
        "a b",
    ]
    texts += [
        "x " * 50,
        "x " * 500,
        " ".join(long_words),
        apply_random_edits(long_words, 900, 3),
        apply_random_edits(long_words, 2_000, 4),
    ]
    # Add pairs exactly at the 80% threshold (40 of 50 shingles) and just below it (39 of 50),
    # then a transitive chain whose first and last documents share no shingles.
    for seed, length in ((5, 44), (6, 43)):
        texts += [
            " ".join(random_words(54, seed)),
            " ".join(random_words(54, seed)[:length]),
        ]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 10)]
    texts += [
        " ".join(random_words(140, 7)[:length])
        for length in (5, 6, 8, 9, 12, 20, 21, 36, 37, 68, 84, 132, 140)
    ]
    rows = assign_doc_ids(texts)
    rows += rows[4:6]
    docs_df = spark.createDataFrame(
        [*rows, (None, "one two")], DOCUMENTS_SCHEMA
    ).selectExpr("*", "1 AS id", "2 AS digest", "3 AS key")
    assert_rows(cluster_near_duplicates(docs_df), plain.jaccard_clusters(rows))


def test_large_clusters_match_brute_force_when_split_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_MEMBERS", 16)
    base = random_words(120, 1)
    passage = random_words(80, 2)
    texts = [apply_random_edits(base, 1 + seed % 3, seed) for seed in range(150)] + [
        apply_random_edits(base, 4, 999)
    ] * 100
    texts += [
        " ".join(passage + random_words(5 + seed % 25, 10 + seed))
        for seed in range(100)
    ]
    rows = assign_doc_ids(texts)
    assert_rows(
        cluster_near_duplicates(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)),
        plain.jaccard_clusters(rows),
    )


def test_small_tiles_find_all_edges_without_pairwise_verification(spark, monkeypatch):
    monkeypatch.setattr(
        jaccard_join, "_verified", lambda pairs_df, *_: pairs_df.limit(0)
    )
    for name, value in {
        "TILE_MEMBERS": 32,
        "PART_SHINGLES": 1_000,
        "REMEMBERED_KEYS": 2,
    }.items():
        monkeypatch.setattr(jaccard_join, name, value)
    rows = assign_doc_ids(
        [
            apply_random_edits(random_words(160, seed % 2), 2 + seed % 3, seed)
            for seed in range(240)
        ]
    )
    rows += rows[:20]
    expected = plain.jaccard_clusters(rows)
    assert 20 < len({component for *_, component in expected}) < 220
    assert_rows(
        cluster_near_duplicates(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)), expected
    )


def test_pages_just_below_threshold_avoid_per_pair_shingle_shuffle(spark, monkeypatch):
    def make_spy(func, sets_per_row):
        return lambda df, *args: shuffled_counts.append(
            sets_per_row * df.count()
        ) or func(df, *args)

    shuffled_counts = []
    monkeypatch.setattr(jaccard_join, "_verified", make_spy(jaccard_join._verified, 2))
    monkeypatch.setattr(
        jaccard_join, "_tile_links", make_spy(jaccard_join._tile_links, 1)
    )
    # Any two pages share 196 of 248 shingles (79%). The only near-duplicate is the last page, which matches page 7.
    template = " ".join(random_words(200, 1))
    texts = [
        " ".join([template, *(f"page{page}word{word}" for word in range(26))])
        for page in range(2_000)
    ]
    clusters_df = cluster_near_duplicates(
        spark.createDataFrame(
            list(enumerate([*texts, f"{texts[7]} more"])), DOCUMENTS_SCHEMA
        )
    )
    assert_rows(clusters_df.filter("doc_id <> component_id"), [(2_000, 223, 7)])
    assert shuffled_counts[-1] >= 1_900 and sum(shuffled_counts) < 20 * 2_000


def test_common_shingle_counts_match_set_intersections():
    rng = np.random.default_rng(1)
    shingle_sets = [
        rng.choice(500, size, replace=False).astype(np.uint64)
        for size in (1, 64, 65, 300, 500)
    ]
    left, right = np.nonzero(~np.eye(len(shingle_sets), dtype=bool))
    expected = [
        len(set(shingle_sets[a]) & set(shingle_sets[b]))
        for a, b in zip(left, right, strict=True)
    ]
    assert count_common_shingles(shingle_sets, left, right).tolist() == expected


def test_custom_config_matches_brute_force_on_small_vocabulary(spark):
    rng = random.Random(1)
    rows = assign_doc_ids(
        [
            " ".join(random_words(rng.randrange(1, 25), seed, vocabulary=40))
            for seed in range(200)
        ]
    )
    clusters_df = cluster_near_duplicates(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        SimilarityConfig(shingle_words=1, percent=45),
    )
    assert_rows(clusters_df, plain.jaccard_clusters(rows, 1, 45))


def test_sample_matches_brute_force(spark, sample):
    rows = to_tuples(read_table(spark, sample, "documents").select("doc_id", "text"))
    assert_rows(queries.similar_documents(spark, sample), plain.jaccard_clusters(rows))


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    rows = [
        (3, "a b", "x"),
        (1, "A B", "z"),
        (1, "A B", "y"),
        (1, "A B", "y"),
        (2, None, "z"),
        (4, "", "w"),
    ]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, row string")
    )
    assert_rows(deduplicated_df, [(1, "A B", "y"), (2, None, "z"), (4, "", "w")])


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_near_duplicates(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect()
        == []
    )


@settings(deadline=None)
@given(
    st.integers(1, 300), st.integers(0, 60), st.integers(0, 60), st.integers(0, 1000)
)
def test_similar_sets_share_more_cells_than_their_spare_count(
    common, left_only, right_only, seed
):
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, common + left_only + right_only, np.uint64
    )
    left = np.sort(hashes[: common + left_only])
    right = np.sort(np.append(hashes[:common], hashes[common + left_only :]))
    width = min(len(bit_sketch(left)), len(bit_sketch(right)))
    folded_sketches = [
        np.bitwise_xor.reduce(
            np.frombuffer(bit_sketch(shingles), np.uint8).reshape(-1, width)
        )
        for shingles in (left, right)
    ]
    assert (
        np.bitwise_count(folded_sketches[0] ^ folded_sketches[1]).sum()
        <= left_only + right_only
    )
    if 100 * common >= 80 * len(hashes):
        band = (min(len(left), len(right)) - 1).bit_length()
        cells = [
            {
                b: (set(keys), spare)
                for b, keys, spare in SimilarityConfig().band_cells(shingles)
            }[band]
            for shingles in (left, right)
        ]
        assert len(cells[0][0] & cells[1][0]) > max(cells[0][1], cells[1][1])


def test_short_text_produces_single_shingle():
    assert [
        len(shingles)
        for shingles in SimilarityConfig().shingle_sets(
            pa.array(["a b", None, "a b c d e f"])
        )
    ] == [1, 0, 2]


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
