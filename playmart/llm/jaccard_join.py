"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

A parity sketch has a fixed number of cells, and each shingle is XORed into one of them. Shingles that two documents
share cancel out, so the number of cells in which their sketches differ is a lower bound on their symmetric difference.

1. Size filter: similar documents have similar sizes, so each pair falls in one size band, which sets the cell count.
2. Prefix filter: if at most d cells can differ, any d + 1 include a match. Each document uses its d + 1 rarest cells as
   blocking keys.
3. Verification: documents that share a key are compared by the Hamming distance of one-bit cells, then by shingles.

Only the connected components are needed, so documents that are already connected are never compared. This keeps the
cost linear for a large cluster of near duplicates: members are first compared with the most typical document, and only
those left unconnected search further. Pages that share a template but fall just below the threshold all stay
unconnected. They are verified in tiles: a shingle set is shuffled once to each tile where it has a new candidate, and
each tile emits only edges.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from playmart.llm.components import components, local_connected_components
from playmart.llm.recurrence import find_entries_with_duplicate_keys
from playmart.llm.tables import select_document_texts
from playmart.llm.words import (
    Words,
    distinct,
    lists_overlap,
    concat_ranges,
    find_run_starts,
    splitmix64,
    hash_ngrams,
    slice_text_batches,
)
from playmart.operators.joins import shuffle_join, skew_join
from playmart.session import materialize, get_shuffle_partitions

CELLS_PER_DIFFERENCE = 1.6
BITS_PER_SHINGLE = 4
TILE_MEMBERS = 2048
# Tiles are verified in parts with roughly this many shingles on each side.
PART_SHINGLES = 1 << 20
# Number of leading keys tracked per document. A pair that shares one of them is verified only under that key.
REMEMBERED_KEYS = 16
TILE_KEY = ("key", "row", "column")


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when their `shingle_words`-word shingles have a Jaccard similarity of at least `percent` / 100."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the percentage must be from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text."""
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingles = hash_ngrams(hashes, self.shingle_words)
        for start, count in zip(
            words.bounds.tolist(), words.counts.tolist(), strict=False
        ):
            if count >= self.shingle_words:
                yield distinct(shingles[start : start + count - self.shingle_words + 1])
            else:
                yield (
                    hash_ngrams(hashes[start : start + count], count)
                    if count
                    else hashes[:0]
                )

    def max_difference(self, total_size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum symmetric difference of two matching sets whose sizes sum to `total_size`."""
        return total_size * (100 - self.percent) // (100 + self.percent)

    def band_cells(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield (band, cell hashes, number of spare cells) for each size band in which the set can have a match.

        A pair belongs to band b if its smaller set has more than 2 ** (b - 1) and at most 2 ** b shingles. Empty cells
        are not selective, so they rank last and are included only when there are too few non-empty cells.
        """
        size = len(shingles)
        min_size = -(-size * self.percent // 100)
        max_size = size * 100 // self.percent
        for band in (
            range((min_size - 1).bit_length(), (size - 1).bit_length() + 1)
            if size
            else ()
        ):
            band_max = 1 << band
            width = (
                int(
                    CELLS_PER_DIFFERENCE
                    * band_max
                    * (100 - self.percent)
                    / self.percent
                )
                + 2
            )
            prefix_length = (
                self.max_difference(size + (max_size if size <= band_max else band_max))
                + 1
            )
            cell_ids = ((shingles >> np.uint64(32)) * np.uint64(width)) >> np.uint64(32)
            starts = find_run_starts(cell_ids)
            cell_ids = cell_ids[starts]
            parities = np.bitwise_xor.reduceat(shingles, starts)
            if len(cell_ids) < prefix_length:
                empty_ids = np.setdiff1d(np.arange(width, dtype=np.uint64), cell_ids)[
                    : prefix_length - len(cell_ids)
                ]
                cell_ids = np.append(cell_ids, empty_ids)
                parities = np.append(parities, np.zeros_like(empty_ids))
            yield band, parities + cell_ids + np.uint64(band << 32), len(
                cell_ids
            ) - prefix_length


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum ID in its connected component.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer words than a shingle has one shingle;
    a null or blank text has none and never matches. The threshold is inclusive, and texts are never truncated. Rows
    with duplicate IDs each produce a result and share their edges, rows with a null ID are dropped, and an empty input
    produces no rows. Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
    """
    texts = select_document_texts(documents)
    profiles = materialize(_build_profiles(texts, similarity))
    representatives = materialize(
        profiles.filter("n_shingles > 0")
        .groupBy("digest", "probes")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    )
    total_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    keys = _select_candidate_keys(texts, representatives, total_shingles, similarity)
    clusters = _find_components(
        keys, materialize(_build_shingle_sets(texts, keys, similarity)), similarity
    )
    duplicates = representatives.join(clusters, "id", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    labels = duplicates.select("digest", coalesce("component", "id").alias("component"))
    labeled = skew_join(profiles.drop("probes"), labels, ["digest"], "left")
    return labeled.select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents to one row per near-duplicate cluster, preserving all columns.

    The row with the lowest ID is kept. Ties are broken by text, then by the JSON encoding of the other columns.
    """
    clusters = cluster_near_duplicates(documents, similarity)
    canonical_ids = materialize(
        clusters.filter("doc_id = component_id").select("doc_id")
    )
    canonical_rows = documents.join(canonical_ids, "doc_id", "left_semi").select(
        "doc_id", struct(documents["*"]).alias("row")
    )
    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("row.text", tiebreaker)
    )
    return (
        canonical_rows.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def _band_fingerprint(shingles: np.ndarray, band: int) -> int:
    """Return a fingerprint of a set within a band. Exact duplicates share it, so their cells are counted once."""
    return (int(shingles.sum()) + band) % (1 << 63)


def _build_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    probe_type = pa.struct({"owner": pa.int64(), "spare": pa.int32()})

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = list(similarity.shingle_sets(batch["text"]))
            probes = [
                [
                    (_band_fingerprint(shingles, band), spare)
                    for band, _, spare in similarity.band_cells(shingles)
                ]
                for shingles in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(
                        [
                            xxhash.xxh3_128_digest(shingles.tobytes())
                            for shingles in sets
                        ],
                        pa.binary(),
                    ),
                    "probes": pa.array(probes, pa.list_(probe_type)),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, probes array<struct<owner: long, spare: int>>"
    return texts.mapInArrow(profile_batches, schema)


def _select_candidate_keys(
    texts: DataFrame,
    representatives: DataFrame,
    shingles: int,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return each blocking `key` on which an `id` may match, with `typicality`: the total frequency of the ID's keys."""

    def emit_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_text_batches(batches):
            sets = similarity.shingle_sets(batch["text"])
            bands = [
                (_band_fingerprint(shingle_set, band), keys)
                for shingle_set in sets
                for band, keys, _ in similarity.band_cells(shingle_set)
            ]
            if bands:
                fingerprints, keys = zip(*bands, strict=True)
                hashed_keys = splitmix64(np.concatenate(keys)).view(np.int64)
                yield np.column_stack(
                    [
                        np.repeat(
                            np.array(fingerprints, np.int64), list(map(len, keys))
                        ),
                        hashed_keys,
                    ]
                )

    shared_cells = find_entries_with_duplicate_keys(
        texts.select("text"), emit_cells, shingles // 2, key_from=1
    )
    probes = representatives.select("id", inline("probes"))
    # Unique cells rank as the rarest, so a set with at most `spare` shared cells has none in its prefix and cannot match.
    candidates = materialize(
        shuffle_join(shared_cells, probes, ["owner"]).filter("size(values) > spare")
    )
    postings = candidates.select("owner", "id", "spare", explode("values").alias("key"))
    with_frequency = skew_join(
        postings, postings.groupBy("key").agg(F.count("*").alias("holders")), ["key"]
    )
    ranked = with_frequency.groupBy("owner", "id", "spare").agg(
        sort_array(collect_list(struct("holders", "key"))).alias("cells")
    )
    prefixes = ranked.selectExpr(
        "id",
        "filter(slice(cells, 1, size(cells) - spare), cell -> cell.holders > 1) AS cells",
    )
    keys = prefixes.selectExpr(
        "id",
        "aggregate(cells.holders, 0L, (sum, n) -> sum + n) AS typicality",
        "cells.key AS keys",
    )
    return materialize(keys.filter("size(keys) > 0")).select(
        "id", "typicality", explode("keys").alias("key")
    )


def _build_shingle_sets(
    texts: DataFrame, keys: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `shingles` and one-bit `sketch` of every ID that has a blocking key."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = list(similarity.shingle_sets(batch["text"]))
            yield pa.record_batch(
                {
                    "id": batch["doc_id"],
                    "size": pa.array(map(len, sets), pa.int64()),
                    "sketch": pa.array(map(bit_sketch, sets), pa.binary()),
                    "shingles": pa.array(
                        [shingles.tobytes() for shingles in sets], pa.binary()
                    ),
                }
            )

    candidate_texts = texts.join(
        keys.select(col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"
    )
    return candidate_texts.mapInArrow(
        shingle_batches, "id long, size long, sketch binary, shingles binary"
    ).filter("size > 0")


def bit_sketch(shingles: np.ndarray) -> bytes:
    """Return a sketch with one parity bit per cell.

    The width is a power of two, so XORing the two halves gives the next narrower sketch.
    """
    width = max(64, BITS_PER_SHINGLE << (len(shingles) - 1).bit_length())
    counts = np.bincount(
        (shingles % np.uint64(width)).astype(np.int64), minlength=width
    )
    return np.packbits(counts & 1).tobytes()


def _find_components(
    keys: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected components of the similarity graph.

    The final stage checks every candidate pair that the cheaper stages left unconnected.
    """
    edges = _verified(_pair_with_most_typical(keys), sets, similarity)
    clusters = components(edges)
    members = _find_unresolved_members(keys.select("key", "id"), clusters)
    nearest_pairs = materialize(_find_nearest_candidates(members, sets, similarity))
    if nearest_pairs.isEmpty():
        return clusters
    edges = edges.unionByName(_verified(nearest_pairs, sets, similarity))
    clusters = components(edges)
    candidate_masks = materialize(
        _build_candidate_masks(
            _find_unresolved_members(members.select("key", "id"), clusters),
            sets,
            similarity,
        )
    )
    remaining_edges = materialize(_tile_links(candidate_masks, sets, similarity))
    return (
        clusters
        if remaining_edges.isEmpty()
        else components(edges.unionByName(remaining_edges))
    )


def _pair_with_most_typical(keys: DataFrame) -> DataFrame:
    """Pair each ID with the highest-`typicality` ID that shares one of its keys."""
    leaders = keys.groupBy("key").agg(F.max(struct("typicality", "id")).alias("leader"))
    with_leader = skew_join(keys.select("key", "id"), leaders, ["key"]).filter(
        "id <> leader.id"
    )
    pairs = with_leader.groupBy("id").agg(F.max("leader")["id"].alias("dst"))
    return materialize(pairs.select(col("id").alias("src"), "dst"))


def _find_unresolved_members(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the members of keys that span multiple components, with per-key counts.

    `holders` counts all members of a key, and `outsiders` counts those outside its largest component. Every pair left
    to compare includes an outsider. Near duplicates share many keys, so keys with identical members are deduplicated.
    """
    labeled = members.join(clusters, "id", "left").select(
        "key", "id", coalesce("component", "id").alias("component")
    )
    component_sizes = labeled.groupBy("key", "component").agg(
        F.count("*").alias("count"), bit_xor(xxhash64("id")).alias("ids")
    )
    key_stats = component_sizes.groupBy("key").agg(
        F.sum("count").alias("holders"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.max(struct("count", "component"))["component"].alias("largest"),
        bit_xor("ids").alias("ids"),
    )
    deduplicated_keys = (
        key_stats.filter("outsiders > 0")
        .groupBy("ids", "holders", "outsiders", "largest")
        .agg(F.min("key").alias("key"))
    )
    return materialize(
        skew_join(labeled, deduplicated_keys.drop("ids"), ["key"], heat_from=members)
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member of a key to every tile where it is on the probe side (`asks`) or build side (`answers`).

    A key's outsiders are hash-partitioned into row blocks (probe side), and all its members into column blocks (build
    side). A tile pairs one row block with one column block.
    """
    num_rows, num_columns = (
        ceil(col(name) / TILE_MEMBERS).cast("int") for name in ("outsiders", "holders")
    )
    row = pmod(F.hash("id"), num_rows)
    column = pmod(F.hash("id"), num_columns)
    is_outsider = col("component") != col("largest")
    build_tiles = transform(
        sequence(lit(0), num_rows - 1),
        lambda index: struct(index.alias("row"), column.alias("column")),
    )
    probe_tiles = transform(
        sequence(lit(0), num_columns - 1),
        lambda index: struct(row.alias("row"), index.alias("column")),
    )
    tiles = when(is_outsider, array_union(build_tiles, probe_tiles)).otherwise(
        build_tiles
    )
    tiled = members.select("*", inline(tiles)).withColumns(
        {
            "outsider": is_outsider,
            "asks": is_outsider & (col("row") == row),
            "answers": col("column") == column,
        }
    )
    return tiled.drop("holders", "outsiders", "largest")


def _filter_by_sketch(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each probe row, the build rows in other components that pass the sketch filter, and their margins."""
    component, size = (tile[name].to_numpy() for name in ("component", "size"))
    sketches = [
        np.frombuffer(sketch, np.uint64) for sketch in tile["sketch"].to_pylist()
    ]
    width = min(map(len, sketches))
    bits = np.stack(
        [np.bitwise_xor.reduce(sketch.reshape(-1, width)) for sketch in sketches]
    )
    probe_rows, build_rows = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("asks", "answers")
    )
    build_bits = bits[build_rows]
    for row in probe_rows:
        distance = np.bitwise_count(build_bits ^ bits[row]).sum(axis=1, dtype=np.int64)
        max_distance = similarity.max_difference(size[build_rows] + size[row])
        margin = max_distance - np.maximum(
            distance, np.abs(size[build_rows] - size[row])
        )
        is_candidate = (margin >= 0) & (component[build_rows] != component[row])
        if is_candidate.any():
            yield row, build_rows[is_candidate], margin[is_candidate]


def _find_nearest_candidates(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """In each tile, pair each outsider with the member of another component that has the nearest sketch."""

    def find_nearest_pairs(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        pairs = [
            (ids[row], ids[candidates[margin == margin.max()]].min())
            for row, candidates, margin in _filter_by_sketch(tile, similarity)
        ]
        pair_array = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.table({"src": pair_array.max(axis=1), "dst": pair_array.min(axis=1)})

    with_sketches = shuffle_join(members, sets.select("id", "size", "sketch"), ["id"])
    return (
        _assign_tiles(with_sketches)
        .groupBy(*TILE_KEY)
        .applyInArrow(find_nearest_pairs, "src long, dst long")
        .distinct()
    )


def _build_candidate_masks(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per `id` and tile `part` where the ID is in a candidate pair not covered by an earlier key.

    `partners` is a bitmask over the part's IDs in ascending order, marking those that this ID must be compared with.
    """
    part_shingles = PART_SHINGLES
    key_fields = [
        ("key", pa.int64()),
        ("row", pa.int32()),
        ("column", pa.int32()),
        ("part", pa.int32()),
    ]
    schema = pa.schema([*key_fields, ("id", pa.int64()), ("partners", pa.binary())])

    def build_tile_masks(tile: pa.Table) -> pa.Table:
        def split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
            return np.split(
                rows, find_run_starts(np.cumsum(size[rows]) // part_shingles)
            )[1:]

        tile = tile.sort_by("id").combine_chunks()
        ids, size, is_outsider = (
            tile[name].to_numpy() for name in ("id", "size", "outsider")
        )
        is_candidate = np.zeros((len(ids), len(ids)), bool)
        for row, candidates, _ in _filter_by_sketch(tile, similarity):
            # A pair of outsiders appears in both directions, so keep only one.
            is_candidate[row, candidates] = ~is_outsider[candidates] | (
                ids[candidates] < ids[row]
            )
        tile_key = tile.select(TILE_KEY).slice(0, 1).to_pylist()[0]
        records = []
        axis_blocks = (
            split_into_blocks(np.flatnonzero(is_candidate.any(axis=axis)))
            for axis in (1, 0)
        )
        for part, (rows, columns) in enumerate(product(*axis_blocks)):
            is_new = is_candidate[np.ix_(rows, columns)] & ~lists_overlap(
                tile["earlier"].chunk(0), rows, columns
            )
            left, right = np.nonzero(is_new)
            part_ids = distinct(
                ids[np.append(rows[is_new.any(axis=1)], columns[is_new.any(axis=0)])]
            )
            masks = np.zeros((len(part_ids), len(part_ids)), bool)
            masks[
                np.searchsorted(part_ids, ids[rows])[left],
                np.searchsorted(part_ids, ids[columns])[right],
            ] = True
            for doc_id, bits in zip(
                part_ids.tolist(), np.packbits(masks, axis=1), strict=True
            ):
                records.append(
                    {**tile_key, "part": part, "id": doc_id, "partners": bits.tobytes()}
                )
        return pa.Table.from_pylist(records, schema)

    # Sort keys by descending member count, since the largest keys cover the most pairs.
    sorted_keys = sort_array(
        collect_set(struct("holders", "key", "outsiders", "largest")), asc=False
    ).alias("held")
    keys_by_id = shuffle_join(
        members.groupBy("id", "component").agg(sorted_keys),
        sets.select("id", "size", "sketch"),
        ["id"],
    )
    keys_by_id = keys_by_id.withColumn("first", F.slice("held.key", 1, REMEMBERED_KEYS))
    with_sketches = keys_by_id.select(
        "*", posexplode("held").alias("place", "each")
    ).selectExpr(
        "id",
        "component",
        "size",
        "sketch",
        "each.*",
        "slice(first, 1, place) AS earlier",
    )
    return (
        _assign_tiles(with_sketches)
        .groupBy(*TILE_KEY)
        .applyInArrow(
            build_tile_masks,
            "key long, row int, column int, part int, id long, partners binary",
        )
    )


def _tile_links(
    seats: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify the materialized candidate masks in `seats` and return a spanning forest of the matches in each part.

    At most one edge is emitted per input row.
    """

    def verify_part(part: pa.Table) -> pa.Table:
        # Rows with the same ID share a position in the bitmask.
        ids, id_index = np.unique(part["id"].to_numpy(), return_inverse=True)
        bits = np.frombuffer(b"".join(part["partners"].to_pylist()), np.uint8).reshape(
            len(id_index), -1
        )
        left, right = np.nonzero(np.unpackbits(bits, axis=1)[:, id_index])
        shingles = [
            np.frombuffer(buffer, np.uint64) for buffer in part["shingles"].to_pylist()
        ]
        size = np.array(list(map(len, shingles)))
        overlap = count_common_shingles(shingles, left, right)
        is_match = 100 * overlap >= similarity.percent * (
            size[left] + size[right] - overlap
        )
        roots = ids[
            local_connected_components(
                len(ids), id_index[left[is_match]], id_index[right[is_match]]
            )
        ]
        return pa.table({"src": ids[roots != ids], "dst": roots[roots != ids]})

    with_shingles = skew_join(seats, sets.select("id", "shingles"), ["id"])
    parts = with_shingles.repartition(
        get_shuffle_partitions(seats.sparkSession), *TILE_KEY, "part"
    ).groupBy(*TILE_KEY, "part")
    return parts.applyInArrow(verify_part, "src long, dst long")


def count_common_shingles(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets indexed by `left` and `right`, using 64-bit bitsets."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    starts = find_run_starts(values[order])
    frequencies = np.diff(starts, append=len(values))
    starts = starts[frequencies > 1]
    frequencies = frequencies[frequencies > 1]
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    overlap = np.zeros(len(left), np.int64)
    for offset in range(0, len(starts), 64):
        counts = frequencies[offset : offset + 64]
        bitsets = np.zeros(len(sets), np.uint64)
        np.bitwise_or.at(
            bitsets,
            set_ids[concat_ranges(starts[offset : offset + 64], counts)],
            bits[: len(counts)].repeat(counts),
        )
        overlap += np.bitwise_count(bitsets[left] & bitsets[right])
    return overlap


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter the materialized `pairs` to those whose shingle sets meet the similarity threshold."""

    def meets_threshold(left: bytes, right: bytes) -> bool:
        combined = np.frombuffer(left + right, np.uint64)
        union_size = len(distinct(combined))
        return 100 * (len(combined) - union_size) >= similarity.percent * union_size

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = [
                meets_threshold(left.as_py(), right.as_py())
                for left, right in zip(batch["one"], batch["other"], strict=True)
            ]
            yield batch.select(["src", "dst"]).filter(pa.array(is_match, pa.bool_()))

    with_src = skew_join(
        pairs, sets.selectExpr("id AS src", "shingles AS one"), ["src"]
    )
    with_both = skew_join(
        with_src,
        sets.selectExpr("id AS dst", "shingles AS other"),
        ["dst"],
        heat_from=pairs,
    )
    return materialize(with_both.mapInArrow(verify_batches, "src long, dst long"))
