"""Detect near-duplicate embeddings using locality-sensitive filtering with spherical caps.

A filter is a direction, and a vector passes it if their inner product exceeds a threshold. Similar vectors share many
filters, while unrelated vectors share few. The directions form random product codes: each is the sum of one codeword
from each half of a rotated space, so the filters a vector passes can be enumerated by scoring the two halves, without
scanning every filter (Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching", SODA 2016).

The vectors that pass a filter form its bucket. The number of filters scales with the table, which keeps bucket sizes
constant. Each vector lands in about thirty buckets, so these are first screened using compact SimHash sketches. A pair
is counted only under its first shared filter, and a full vector is shuffled only to buckets that are the first it
shares with some candidate. Exact cosine similarity is computed there.

Learned embeddings tend to share a dominant direction, and would all pass the filters near it. Vectors are therefore
centered before filters and sketches are computed. Centering preserves distances, and the thresholds are adjusted for
the wider angles.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    first,
    md5,
    percentile,
    posexplode,
    size,
    sort_array,
    to_json,
    unhex,
)

from playmart.llm.components import components, local_connected_components
from playmart.llm.words import to_list_array, lists_overlap, splitmix64
from playmart.operators.joins import lookup_join, skew_join
from playmart.session import materialize

NUM_CODES = 6
MIN_CODEWORDS = 8
BUCKET_BLOCK_SIZE = 256
BLOCK_MEMBERS = 1024
SKETCH_BITS = 256
# Allowed Hamming distance between the sketches of a linked pair, in standard deviations above the expected distance.
SKETCH_MARGIN = 4.5
CALIBRATION_VECTORS = 512
# The center stays far enough from every vector that linked pairs have at least this cosine after centering.
MIN_CENTERED_COSINE = 0.3
MIN_SQUARED_RADIUS = 0.01
# Codes are sized for this fraction of the vectors, so a few outliers near the center do not raise the cost for all.
OUTER_SHARE = 0.95
SCORES_PER_STEP = 1 << 20
TILE_KEY = ("filter", "low", "high")

# Takes a table of members and two arrays of row indices, and returns a boolean matrix marking the similar pairs.
PairPredicate = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ProductCode:
    """Filter directions `halves[0][:, i] + halves[1][:, j]` and the inner product a unit vector needs to pass one."""

    halves: tuple[np.ndarray, np.ndarray]
    threshold: float
    min_passes: int

    @classmethod
    def random(
        cls, dimensions: int, num_codewords: int, expected_passes: int, seed: list[int]
    ) -> "ProductCode":
        """Generate a code calibrated so that a random vector passes about `expected_passes` filters."""
        rng = np.random.default_rng(seed)
        rotation = np.linalg.qr(rng.standard_normal((max(dimensions, 2),) * 2))[0][
            :dimensions
        ]
        bases = np.array_split(rotation, 2, axis=1)
        codebooks = [
            basis
            @ _l2_normalize(rng.standard_normal((num_codewords, basis.shape[1]))).T
            for basis in bases
        ]
        samples = _l2_normalize(rng.standard_normal((CALIBRATION_VECTORS, dimensions)))
        left_scores, right_scores = (
            np.sort(samples @ half, axis=1)[:, -4 * expected_passes :]
            for half in codebooks
        )
        scores = np.sort((left_scores[:, :, None] + right_scores[:, None, :]).ravel())
        return cls(
            (codebooks[0], codebooks[1]),
            float(scores[-min(len(scores), expected_passes * len(samples))]),
            (expected_passes + 1) // 2,
        )

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter index for every filter that each vector passes.

        The threshold is lowered for vectors that would otherwise pass fewer than `min_passes` filters.
        """
        scores = [vectors @ half for half in self.halves]
        left_order, right_order = (np.argsort(-half, axis=1) for half in scores)
        left_scores = np.take_along_axis(scores[0], left_order, 1)
        right_scores = np.take_along_axis(scores[1], right_order, 1)
        top_scores = np.sort(
            (
                left_scores[:, : self.min_passes, None]
                + right_scores[:, None, : self.min_passes]
            ).reshape(len(vectors), -1)
        )
        thresholds = np.minimum(
            self.threshold, top_scores[:, -min(self.min_passes, top_scores.shape[1])]
        )
        rows, matches = np.arange(len(vectors)), []
        for rank in range(left_scores.shape[1]):
            rows = rows[
                left_scores[rows, rank] + right_scores[rows, 0] >= thresholds[rows]
            ]
            if not len(rows):
                break
            hits, right_ranks = np.nonzero(
                left_scores[rows, rank, None] + right_scores[rows]
                >= thresholds[rows, None]
            )
            matches.append(
                (
                    rows[hits],
                    left_order[rows[hits], rank] * left_scores.shape[1]
                    + right_order[rows[hits], right_ranks],
                )
            )
        return np.concatenate([rows for rows, _ in matches]), np.concatenate(
            [filters for _, filters in matches]
        )


@dataclass(frozen=True)
class Center:
    """The `point` used to center unit vectors of the same dimension. OUTER_SHARE of them lie outside the radius."""

    point: np.ndarray
    squared_radius: float

    @classmethod
    def toward(
        cls, mean: np.ndarray, percentile_dot: float, max_dot: float, min_cosine: float
    ) -> "Center":
        """Return the center closest to `mean` that keeps the required minimum distance from every vector.

        `percentile_dot` and `max_dot` are the OUTER_SHARE percentile and the maximum of the vectors' dot products with
        `mean`.
        """
        mean_norm = float(np.linalg.norm(mean))
        if mean_norm == 0:
            return cls(mean, 1.0)
        max_projection = min(max_dot / mean_norm, 1.0)
        min_squared_distance = max(
            (1 - min_cosine) / (1 - MIN_CENTERED_COSINE), MIN_SQUARED_RADIUS
        )
        discriminant = max_projection**2 - 1 + min_squared_distance
        shift = (
            mean_norm
            if discriminant < 0
            else min(mean_norm, max(max_projection - math.sqrt(discriminant), 0.0))
        )
        return cls(
            mean * shift / mean_norm,
            1 - 2 * shift * min(percentile_dot / mean_norm, max_projection) + shift**2,
        )

    def offsets(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.point if vectors.shape[1] == len(self.point) else vectors


def centered_cosine(
    cosine: float, squared_radius: float | np.ndarray
) -> float | np.ndarray:
    """Return a lower bound on the cosine of two unit vectors after centering.

    `cosine` is their original similarity, and both must be at least `sqrt(squared_radius)` from the center.
    """
    return 1 - (1 - cosine) / squared_radius


def choose_code_parameters(
    num_vectors: int, min_cosine: float, shared_filters: float
) -> tuple[int, int]:
    """Choose codewords per half and passes per code so a pair at `min_cosine` shares about `shared_filters` filters."""
    normal = NormalDist()
    pass_probability = min(BUCKET_BLOCK_SIZE / max(num_vectors, 1), 1 / 16)
    z_threshold = -normal.inv_cdf(pass_probability)
    collision_probability = 2 * normal.cdf(
        -z_threshold * math.sqrt((1 - min_cosine) / (1 + min_cosine))
    )
    expected_passes = math.ceil(shared_filters / collision_probability / NUM_CODES)
    return (
        max(MIN_CODEWORDS, math.ceil(math.sqrt(expected_passes / pass_probability))),
        expected_passes,
    )


def near_duplicates(
    embeddings_df: DataFrame,
    min_cosine: float = 0.9,
    shared_filters: float = 12,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return `vec_id`, `n_links`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true for rows with that id.

    Two rows are linked if the cosine similarity of their `embedding`, in double precision, is at least `min_cosine`.
    There are no false positives. Recall is about 0.99 for pairs exactly at the threshold and increases with
    `shared_filters` and with similarity. Exact duplicates are always found. If the vectors share a dominant direction,
    recall is lower for pairs where both are among the 5% closest to it. Buckets are never truncated: large ones are
    compared block by block across multiple tasks.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are never linked, nor are vectors
    of different dimensions. Repeated rows count as exact duplicates, rows with a null id are dropped, and empty input
    produces an empty result.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The cosine must be above 0 and at most 1")
    is_valid = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x <> 0)"
    vectors_df = embeddings_df.filter("vec_id IS NOT NULL").selectExpr(
        "cast(vec_id AS bigint) AS vec_id", f"if({is_valid}, embedding, NULL) AS vector"
    )
    vectors_df = vectors_df.withColumn("digest", unhex(md5(to_json("vector"))))
    unique_df = materialize(
        vectors_df.filter("vector IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    sketches_df = materialize(
        _with_filters(unique_df, min_cosine, shared_filters, seed)
    )
    bucket_sizes_df = (
        sketches_df.select(explode("filters").alias("filter")).groupBy("filter").count()
    )
    num_blocks = ceil(col("count") / BLOCK_MEMBERS).cast("int").alias("blocks")
    large_buckets_df = materialize(
        bucket_sizes_df.select("filter", num_blocks).filter("blocks > 1")
    )
    candidates_df = materialize(
        _select_candidate_members(
            _assign_tiles(
                materialize(_prune_filters(sketches_df, large_buckets_df)),
                large_buckets_df,
            )
        )
    )
    local_links_df = materialize(
        _local_links(candidates_df.join(unique_df.drop("digest"), "id"), min_cosine)
    )
    edges_df = materialize(
        local_links_df.filter("id <> root")
        .selectExpr("id AS src", "root AS dst")
        .distinct()
    )
    degrees_df = local_links_df.groupBy("id").agg(F.sum("links").alias("links"))
    linked_df = unique_df.join(degrees_df, "id", "left").join(
        components(edges_df), "id", "left"
    )
    clusters_df = linked_df.selectExpr(
        "digest",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, id) AS least",
    )
    joined_df = skew_join(
        vectors_df.drop("vector"), clusters_df.filter("n_links > 0"), ["digest"], "left"
    )
    result_df = joined_df.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(least, vec_id) AS component_id",
    )
    return result_df.withColumn("kept", col("vec_id") == col("component_id"))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix, scaling each row by a power of two.

    The scaling preserves cosine similarity and prevents overflow and underflow in squared norms.
    """
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _compute_center(unique_df: DataFrame, min_cosine: float) -> Center:
    """Compute the center of the vectors with the most common dimension. Other vectors are left uncentered."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {
                    "place": np.arange(dim),
                    "total": _l2_normalize(_to_scaled_matrix(batch["vector"])).sum(
                        axis=0
                    ),
                }
            )

    def compute_dot_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {"product": _l2_normalize(_to_scaled_matrix(batch["vector"])) @ mean}
            )

    most_common = (
        unique_df.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    if most_common is None:
        return Center(np.zeros(0), 1.0)
    dim, count = most_common
    vectors_df = unique_df.select("vector").filter(size("vector") == dim)
    totals = (
        vectors_df.mapInArrow(compute_partial_sums, "place long, total double")
        .groupBy("place")
        .agg(F.sum("total"))
        .collect()
    )
    mean = np.array([total for _, total in sorted(totals)]) / count
    # Rounding limits the exact percentile to at most 2,001 distinct values.
    agg_exprs = percentile(F.round("product", 3), OUTER_SHARE), F.max("product")
    return Center.toward(
        mean,
        *vectors_df.mapInArrow(compute_dot_products, "product double")
        .agg(*agg_exprs)
        .first(),
        min_cosine,
    )


def _with_filters(
    unique_df: DataFrame, min_cosine: float, shared_filters: float, seed: int
) -> DataFrame:
    """Add the `filters`, `sketch` and `slack` columns to each vector.

    With high probability, the Hamming distance between two linked vectors' sketches is at most their larger `slack`.
    """
    center = _compute_center(unique_df, min_cosine)
    adjusted_cosine = centered_cosine(min_cosine, center.squared_radius)
    num_codewords, expected_passes = choose_code_parameters(
        unique_df.count(), adjusted_cosine, shared_filters
    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codes_by_dim: dict[int, list[ProductCode]] = {}
        for batch in batches:
            dims = pc.list_value_length(batch["vector"])
            for dim in pc.unique(dims).to_pylist():
                if dim not in codes_by_dim:
                    codes_by_dim[dim] = [
                        ProductCode.random(
                            dim, num_codewords, expected_passes, [seed, n]
                        )
                        for n in range(NUM_CODES)
                    ]
                same_dim_batch = batch.filter(pc.equal(dims, dim))
                chunk_size = max(
                    1, SCORES_PER_STEP // max(num_codewords, dim, SKETCH_BITS)
                )
                for start in range(0, len(same_dim_batch), chunk_size):
                    yield add_filters_and_sketches(
                        same_dim_batch.slice(start, chunk_size), codes_by_dim[dim], dim
                    )

    def add_filters_and_sketches(
        batch: pa.RecordBatch, codes: list[ProductCode], dim: int
    ) -> pa.RecordBatch:
        centered = center.offsets(_l2_normalize(_to_scaled_matrix(batch["vector"])))
        vectors = _l2_normalize(centered)
        decoded = [code.decode(vectors) for code in codes]
        rows = np.concatenate([rows for rows, _ in decoded])
        filter_ids = np.concatenate(
            [
                filters * NUM_CODES + code_index
                for code_index, (_, filters) in enumerate(decoded)
            ]
        )
        filter_hashes = (splitmix64(filter_ids) ^ splitmix64(np.array([-dim]))).view(
            np.int64
        )
        hyperplanes = np.random.default_rng([seed, NUM_CODES]).standard_normal(
            (dim, SKETCH_BITS)
        )
        sketches = pa.array(
            map(bytes, np.packbits(vectors @ hyperplanes > 0, axis=1)), pa.binary()
        )
        filters = to_list_array(filter_hashes[np.argsort(rows)], np.bincount(rows))
        flip_prob = (
            np.arccos(
                centered_cosine(min_cosine, np.einsum("ij,ij->i", centered, centered))
            )
            / np.pi
        )
        max_distance = (
            SKETCH_BITS * flip_prob
            + SKETCH_MARGIN * np.sqrt(SKETCH_BITS * flip_prob * (1 - flip_prob))
            + 1
        )
        sketched_batch = batch.append_column("filters", filters).append_column(
            "sketch", sketches
        )
        return sketched_batch.append_column(
            "slack", pa.array(max_distance.astype(np.int16))
        )

    vectors_df = unique_df.select("id", "copies", "vector")
    vector_type = dict(vectors_df.dtypes)["vector"]
    schema = f"id long, copies long, vector {vector_type}, filters array<long>, sketch binary, slack short"
    return vectors_df.mapInArrow(process_partition, schema)


def _sketch_match_mask(
    members: pa.Table, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return a `rows` x `columns` mask of the member pairs whose sketches are within the allowed Hamming distance."""
    sketch_words = np.frombuffer(
        b"".join(members["sketch"].to_pylist()), np.uint64
    ).reshape(members.num_rows, -1)
    distances = np.zeros((len(rows), len(columns)), np.int16)
    max_distance = members["slack"].to_numpy()
    for word in sketch_words.T:
        distances += np.bitwise_count(word[rows, None] ^ word[columns])
    return distances <= np.maximum(max_distance[rows, None], max_distance[columns])


def _prune_filters(sketches_df: DataFrame, large_buckets_df: DataFrame) -> DataFrame:
    """Keep only each sketch's `filters` whose bucket is large or contains another similar sketch, in sorted order."""

    def prune_bucket(members: pa.Table) -> pa.Table:
        indices = np.arange(members.num_rows)
        has_candidate = _sketch_match_mask(members, indices, indices).sum(axis=1) > 1
        return members.select(["id", "filter"]).filter(pa.array(has_candidate))

    postings_df = sketches_df.select(
        "id", "sketch", "slack", explode("filters").alias("filter")
    )
    small_postings_df = lookup_join(
        postings_df, large_buckets_df, ["filter"], "left_anti"
    )
    large_postings_df = lookup_join(
        postings_df.select("id", "filter"), large_buckets_df, ["filter"], "left_semi"
    )
    retained_df = (
        small_postings_df.groupBy("filter")
        .applyInArrow(prune_bucket, "id long, filter long")
        .unionByName(large_postings_df)
    )
    filters_df = retained_df.groupBy("id").agg(
        sort_array(collect_list("filter")).alias("filters")
    )
    return sketches_df.select("id", "sketch", "slack").join(filters_df, "id")


def _assign_tiles(sketches_df: DataFrame, large_buckets_df: DataFrame) -> DataFrame:
    """Return one row per tile member, with its `earlier` filters. A tile pairs blocks `low` and `high` of a bucket."""
    postings_df = sketches_df.select(
        "*", posexplode("filters").alias("place", "filter")
    )
    joined_df = lookup_join(
        postings_df, large_buckets_df, ["filter"], "left", spread_by=["id"]
    )
    block_pairs_df = joined_df.selectExpr(
        "*",
        "pmod(hash(id), coalesce(blocks, 1)) AS block",
        "explode(sequence(0, coalesce(blocks, 1) - 1)) AS partner",
    )
    return block_pairs_df.selectExpr(
        "filter",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block",
        "id",
        "sketch",
        "slack",
        "slice(filters, 1, place) AS earlier",
    )


def _find_new_pairs(
    tile: pa.Table, predicate: PairPredicate
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the tile's distinct pairs that satisfy `predicate` and share no earlier filter."""
    block_ids = tile["block"].to_numpy()
    low, high = (
        np.flatnonzero(block_ids == tile[name][0].as_py()) for name in ("low", "high")
    )
    is_similar = predicate(tile, low, high)
    if tile["low"][0] == tile["high"][0]:
        is_similar = np.triu(is_similar, 1)
    row_mask = is_similar.any(axis=1)
    column_mask = is_similar.any(axis=0)
    low = low[row_mask]
    high = high[column_mask]
    is_similar = is_similar[row_mask][:, column_mask]
    left, right = np.nonzero(
        is_similar & ~lists_overlap(tile["earlier"].combine_chunks(), low, high)
    )
    return low[left], high[right]


def _select_candidate_members(tiles: DataFrame) -> DataFrame:
    """Keep the tile members that have a sketch match with which they share no earlier filter.

    Only these members need their full vectors joined in for the tile.
    """
    output_schema = tiles.drop("sketch", "slack").schema

    def select_candidates(tile: pa.Table) -> pa.Table:
        pair_counts = np.bincount(
            np.concatenate(_find_new_pairs(tile, _sketch_match_mask)),
            minlength=tile.num_rows,
        )
        return tile.select(output_schema.names).filter(pa.array(pair_counts > 0))

    return tiles.groupBy(*TILE_KEY).applyInArrow(select_candidates, output_schema)


def _local_links(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Return the link count and local component `root` for each linked `id` in each tile, without emitting pairs."""

    def cosine_match_mask(
        tile: pa.Table, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        return (
            vectors[rows]
            @ vectors[columns].T
            / np.sqrt(np.outer(sq_norms[rows], sq_norms[columns]))
            >= min_cosine
        )

    def compute_tile_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        src, dst = _find_new_pairs(tile, cosine_match_mask)
        degrees = np.bincount(src, copies[dst], len(ids)) + np.bincount(
            dst, copies[src], len(ids)
        )
        roots = ids[local_connected_components(len(ids), src, dst)]
        has_links = degrees > 0
        return pa.table(
            {
                "id": ids[has_links],
                "links": degrees[has_links].astype(np.int64),
                "root": roots[has_links],
            }
        )

    return tiles.groupBy(*TILE_KEY).applyInArrow(
        compute_tile_links, "id long, links long, root long"
    )
