import numpy as np
import pytest

from playmart.llm import embedding_dedup
from playmart.llm.embedding_dedup import (
    NUM_CODES,
    Center,
    ProductCode,
    centered_cosine,
    choose_code_parameters,
    near_duplicates,
)
from tests.llm import plain
from tests.support.compare import assert_rows, to_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def make_pairs_with_cosine(
    cosine: float, count: int, dimensions: int = 64
) -> tuple[np.ndarray, np.ndarray]:
    base, orthogonal = np.random.default_rng(1).standard_normal((2, count, dimensions))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= (orthogonal * base).sum(axis=1, keepdims=True) * base
    return base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def make_anisotropic_vectors(
    mean_cosine: float, count: int, dimensions: int = 64
) -> np.ndarray:
    """Generate unit vectors around one direction, with a pairwise cosine similarity of about `mean_cosine`."""
    vectors = np.random.default_rng(3).standard_normal((count, dimensions)) * np.sqrt(
        (1 - mean_cosine) / dimensions
    )
    vectors[:, 0] += np.sqrt(mean_cosine)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors: np.ndarray, cosine: float) -> np.ndarray:
    orthogonal = np.random.default_rng(4).standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def table(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        list(enumerate(vectors.astype(np.float32).tolist())), EMBEDDINGS_SCHEMA
    )


def test_decode_returns_all_codewords_above_threshold():
    code = ProductCode.random(64, 40, 6, [1])
    vectors = make_pairs_with_cosine(0.9, 200)[0]
    scores = (
        (vectors @ code.halves[0])[:, :, None] + (vectors @ code.halves[1])[:, None, :]
    ).reshape(200, -1)
    thresholds = np.minimum(code.threshold, np.sort(scores)[:, -code.min_passes])
    assert sorted(zip(*code.decode(vectors), strict=True)) == sorted(
        zip(*np.nonzero(scores >= thresholds[:, None]), strict=True)
    )


@pytest.mark.parametrize("rows", [1_000, 100_000, 100_000_000])
def test_recall_at_threshold_holds_across_table_sizes(rows):
    left, right = make_pairs_with_cosine(0.9, 400)
    matched = set()
    for seed in range(NUM_CODES):
        code = ProductCode.random(64, *choose_code_parameters(rows, 0.9, 12), [0, seed])
        matched |= {
            row
            for row, _ in set(zip(*code.decode(left), strict=True))
            & set(zip(*code.decode(right), strict=True))
        }
    assert len(matched) >= 0.97 * 400


def test_matches_pairs_just_above_threshold_and_none_below(spark):
    above = make_pairs_with_cosine(0.901, 1_000)
    below = make_pairs_with_cosine(0.899, 1_000)
    vectors = np.vstack(
        [above[0][:500], 3 * above[1][:500], below[0][500:], below[1][500:]]
    )
    degrees = np.array(
        [row[1] for row in sorted(to_tuples(near_duplicates(table(spark, vectors))))]
    )
    assert (
        degrees[:1_000].mean() >= 0.97
        and degrees.max() == 1
        and not degrees[1_000:].any()
    )


@pytest.mark.parametrize("mean_cosine", [0.5, 0.7])
def test_recall_holds_for_anisotropic_vectors(spark, mean_cosine):
    base_vectors = make_anisotropic_vectors(mean_cosine, 4_000)
    vectors = np.vstack(
        [base_vectors, rotate_vectors(base_vectors[:500], 0.901)]
    ).astype(np.float32)
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    expected = (normalized @ normalized.T >= 0.9).sum(axis=1) - 1
    degrees = np.array(
        [row[1] for row in sorted(to_tuples(near_duplicates(table(spark, vectors))))]
    )
    assert (degrees <= expected).all() and degrees.sum() >= 0.97 * expected.sum() >= 970


@pytest.mark.parametrize("mean_cosine", [0.5, 0.7])
def test_comparison_count_grows_subquadratically(spark, mean_cosine):
    def count_comparisons(count: int) -> int:
        df = table(spark, make_anisotropic_vectors(mean_cosine, count)).selectExpr(
            "vec_id id", "1L copies", "embedding vector"
        )
        bucket_sizes_df = (
            embedding_dedup._with_filters(df, 0.9, 12, 0)
            .selectExpr("explode(filters)")
            .groupBy("col")
            .count()
        )
        return bucket_sizes_df.selectExpr("sum(count * (count - 1) div 2)").first()[0]

    assert count_comparisons(40_000) < 8**1.5 * count_comparisons(5_000)


def test_centering_keeps_min_cosine_for_vector_along_mean_direction():
    axis = np.eye(64)[:1].repeat(500, axis=0)
    center = Center.toward(0.9 * axis[0], 0.9, 0.9, min_cosine=0.9)
    left = center.offsets(axis)
    right = center.offsets(rotate_vectors(axis, 0.9))
    cosines = (
        (left * right).sum(axis=1)
        / np.linalg.norm(left, axis=1)
        / np.linalg.norm(right, axis=1)
    )
    lower_bound = centered_cosine(0.9, center.squared_radius)
    assert (
        cosines.min()
        >= lower_bound
        == pytest.approx(embedding_dedup.MIN_CENTERED_COSINE)
    )


def test_counts_each_edge_once_when_dense_cluster_is_split_into_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_MEMBERS", 64)
    rng = np.random.default_rng(2)
    cluster = rng.standard_normal(32) + 0.1 * rng.standard_normal((300, 32))
    vectors = np.vstack(
        [rng.standard_normal((300, 32)), cluster, np.tile(cluster[7], (200, 1))]
    ).astype(np.float32)
    assert_rows(
        near_duplicates(table(spark, vectors)),
        plain.cosine_clusters(list(range(800)), vectors),
    )


def test_shuffles_vector_once_per_match_even_in_large_buckets(spark, monkeypatch):
    shuffled_counts = []
    original_local_links = embedding_dedup._local_links

    def spy(tiles_df, min_cosine):
        shuffled_counts.append(tiles_df.count())
        return original_local_links(tiles_df, min_cosine)

    monkeypatch.setattr(embedding_dedup, "BLOCK_MEMBERS", 64)
    monkeypatch.setattr(embedding_dedup, "_local_links", spy)
    left, right = make_pairs_with_cosine(0.98, 1_200)
    vectors = np.vstack([left, right[:300]]).astype(np.float32)
    assert_rows(
        near_duplicates(table(spark, vectors)),
        plain.cosine_clusters(list(range(1_500)), vectors),
    )
    assert 600 <= shuffled_counts[0] < 660


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        None,
        [],
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [nan, 1.0],
        [nan, 1.0],
        [inf, 1.0],
        [inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e38, 1e38]),
        (21, [1e-40, 1e-40]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-2.0]),
        (24, [-5.0]),
        (25, [1.0]),
        (25, [1.0]),
    ]
    embeddings_df = spark.createDataFrame(
        [*rows, (None, [1.0])], EMBEDDINGS_SCHEMA
    ).selectExpr("*", "1 AS id", "2 AS vector")
    expected_valid = [
        (20, 1, 20),
        (21, 1, 20),
        (22, 0, 22),
        (23, 1, 23),
        (24, 1, 23),
        (25, 1, 25),
        (25, 1, 25),
    ]
    expected = [(i, 0, i) for i in range(len(invalid_vectors))] + expected_valid
    assert_rows(
        near_duplicates(embeddings_df), [(*row, row[0] == row[2]) for row in expected]
    )
    assert near_duplicates(embeddings_df.limit(0)).collect() == []
