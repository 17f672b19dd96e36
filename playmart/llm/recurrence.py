"""Find duplicate hashes in a corpus.

There is one hash for every few words and most are unique, so one Spark row per hash would be several times the size of
the text. Hashes are instead packed into one array per bucket and shuffled twice: by hash to find the duplicates, then
by owner to collect the results.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.words import to_list_array, find_run_starts, splitmix64

ENTRIES_PER_CHUNK = 500_000
ENTRIES_PER_BUCKET = 500_000
MIN_BUCKETS = 32
PACKED_SCHEMA = "bucket long, width int, entries binary"

Emitter = Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]


def find_entries_with_duplicate_keys(
    df: DataFrame,
    emit_entries: Emitter,
    expected_entries: int,
    key_from: int,
    spare_first: bool = False,
) -> DataFrame:
    """Return each `owner` with the distinct `values` of its entries that share a key with another entry.

    `emit_entries` converts batches of `df` into about `expected_entries` entries in total. An entry is an int64 row
    that starts with an owner and a value; its columns from index `key_from` onwards form the key, which must be a
    uniformly distributed hash. Identical entries count once. With `spare_first`, the smallest (owner, value) of each
    key is excluded.

    Hot keys are resolved map-side to avoid skew. Each chunk sends at most two entries per key to that key's bucket. The
    rest are already known to be duplicates and are distributed evenly over a second set of buckets, with negative ids.
    """
    num_buckets = max(MIN_BUCKETS, -(-expected_entries // ENTRIES_PER_BUCKET))
    max_pending_per_key = 1 if spare_first else 2

    def partition_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _concat_into_chunks(emit_entries(batches)):
            singletons, duplicates, rank = _rank_within_key(chunk, key_from)
            pending = np.concatenate(
                [singletons, duplicates[rank < max_pending_per_key]]
            )
            confirmed = duplicates[rank >= max_pending_per_key]
            entry_hashes = splitmix64(
                splitmix64(confirmed[:, 0]).view(np.int64) ^ confirmed[:, 1]
            ).view(np.int64)
            yield _pack_entries(pending, pending[:, key_from] % num_buckets)
            yield _pack_entries(confirmed[:, :2], -1 - entry_hashes % num_buckets)

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        entries = _unpack_entries(bucket)
        if bucket["bucket"][0].as_py() < 0:
            pairs = _sorted_distinct(entries, [0, 1])
        else:
            _, duplicates, rank = _rank_within_key(entries, key_from)
            pairs = (duplicates[rank > 0] if spare_first else duplicates)[:, :2]
        return pa.Table.from_batches(
            [_pack_entries(pairs, splitmix64(pairs[:, 0]).view(np.int64) % num_buckets)]
        )

    def collect_by_owner(bucket: pa.Table) -> pa.Table:
        pairs = _sorted_distinct(_unpack_entries(bucket), [0, 1])
        starts = find_run_starts(pairs[:, 0])
        values = to_list_array(pairs[:, 1].copy(), np.diff(starts, append=len(pairs)))
        return pa.table({"owner": pairs[starts, 0], "values": values})

    by_owner = (
        df.mapInArrow(partition_entries, PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(find_duplicates, PACKED_SCHEMA)
    )
    return by_owner.groupBy("bucket").applyInArrow(
        collect_by_owner, "owner long, values array<long>"
    )


def _concat_into_chunks(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part)
        if size >= ENTRIES_PER_CHUNK:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _sorted_distinct(entries: np.ndarray, columns: list[int]) -> np.ndarray:
    sorted_entries = entries.take(
        np.lexsort([entries[:, column] for column in reversed(columns)]), axis=0
    )
    return sorted_entries[_differs_from_previous(sorted_entries)]


def _differs_from_previous(rows: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always True."""
    differs = np.ones(len(rows), bool)
    differs[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    return differs


def _rank_within_key(
    entries: np.ndarray, key_from: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct entries with a unique key, those with a duplicate key, and the latter's ranks within their key."""
    order = np.argsort(entries[:, key_from])
    run_lengths = np.diff(
        find_run_starts(entries[order, key_from]), append=len(entries)
    )
    is_candidate = np.repeat(run_lengths > 1, run_lengths)
    candidates = _sorted_distinct(
        entries.take(order[is_candidate], axis=0),
        [*range(key_from, entries.shape[1]), 0, 1],
    )
    starts = np.flatnonzero(_differs_from_previous(candidates[:, key_from:]))
    run_lengths = np.diff(starts, append=len(candidates))
    is_duplicate = np.repeat(run_lengths > 1, run_lengths)
    rank = np.arange(len(candidates)) - np.repeat(starts, run_lengths)
    return (
        np.concatenate(
            [
                entries.take(np.sort(order[~is_candidate]), axis=0),
                candidates[~is_duplicate],
            ]
        ),
        candidates[is_duplicate],
        rank[is_duplicate],
    )


def _pack_entries(entries: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(bucket_ids, kind="stable")
    starts = find_run_starts(bucket_ids[order])
    groups = np.split(entries.take(order, axis=0), starts)[1:]
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]],
            "width": np.full(len(starts), entries.shape[1], np.int32),
            "entries": pa.array([group.tobytes() for group in groups], pa.binary()),
        }
    )


def _unpack_entries(bucket: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(bucket["entries"].to_pylist()), np.int64).reshape(
        -1, bucket["width"][0].as_py()
    )
