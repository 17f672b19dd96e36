"""Count pairs of frequency-ranked ids and serialize the counts for a shuffle.

When ids are frequency ranks, most occurrences fall in the top-left corner of the pair matrix. The matrix is split into
square tiles. Dense tiles are counted by direct indexing, and sparse tiles together as one sorted coordinate list.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playmart.llm.words import find_run_starts, splitmix64

TILE_SIZE = 64
# A tile is dense if it is within the first CORNER_TILES on both axes and has at least MIN_DENSE_PAIRS occurrences.
CORNER_TILES = 256
MIN_DENSE_PAIRS = TILE_SIZE**2 // 8


@dataclass(frozen=True)
class PairAddressSpace:
    """Maps each (left, right) pair with `right < width` to an integer address, range-partitioned by shard.

    Each matrix row is distributed round-robin across the shards from a hashed starting shard, so that a frequent word
    or a dense tile does not cause skew.
    """

    shards: int
    width: int

    @property
    def shard_span(self) -> int:
        return (2**63 - 1) // self.shards

    @property
    def row_span(self) -> int:
        return -(-self.width // self.shards)

    def require_rows(self, num_rows: int) -> None:
        if num_rows * self.row_span > self.shard_span:
            raise ValueError(
                f"{num_rows} phrases and {self.width} words exceed 64-bit addresses; raise the least count"
            )

    def address(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shard = (right + self._first_shard(left)) % self.shards
        return shard * self.shard_span + left * self.row_span + right // self.shards

    def pair(self, addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shard, shard_offset = np.divmod(addresses, self.shard_span)
        left, row_offset = np.divmod(shard_offset, self.row_span)
        return (
            left,
            row_offset * self.shards + (shard - self._first_shard(left)) % self.shards,
        )

    def _first_shard(self, left: np.ndarray) -> np.ndarray:
        return (splitmix64(left) >> np.uint64(2)).view(np.int64)


def count_pairs(
    left: np.ndarray, right: np.ndarray, address_space: PairAddressSpace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted addresses of the distinct pairs and their occurrence counts."""
    in_corner = np.maximum(left, right) < CORNER_TILES * TILE_SIZE
    tile_ids = np.where(
        in_corner,
        left // TILE_SIZE * CORNER_TILES + right // TILE_SIZE,
        CORNER_TILES**2,
    )
    dense_tiles = np.flatnonzero(
        np.bincount(tile_ids)[: CORNER_TILES**2] >= MIN_DENSE_PAIRS
    )
    tile_to_slot = np.full(CORNER_TILES**2 + 1, -1)
    tile_to_slot[dense_tiles] = np.arange(len(dense_tiles))
    is_dense = tile_to_slot[tile_ids] >= 0

    shape = (len(dense_tiles), TILE_SIZE, TILE_SIZE)
    cell_indices = (
        tile_to_slot[tile_ids[is_dense]] * TILE_SIZE + left[is_dense] % TILE_SIZE
    ) * TILE_SIZE + right[is_dense] % TILE_SIZE
    dense_counts = np.bincount(cell_indices, minlength=np.prod(shape)).reshape(shape)
    slot, row, column = np.nonzero(dense_counts)
    tile_row, tile_column = np.divmod(dense_tiles[slot], CORNER_TILES)
    dense_addresses = address_space.address(
        tile_row * TILE_SIZE + row, tile_column * TILE_SIZE + column
    )

    sparse_addresses = np.sort(address_space.address(left[~is_dense], right[~is_dense]))
    starts = find_run_starts(sparse_addresses)
    counts = [
        np.diff(starts, append=len(sparse_addresses)),
        dense_counts[slot, row, column],
    ]
    return sum_by_key(
        np.concatenate([sparse_addresses[starts], dense_addresses]),
        np.concatenate(counts),
    )


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their summed counts. Presorted runs are merged rather than re-sorted."""
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def iter_shard_slices(shard_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield `(shard, slice)` for each run of equal shard ids."""
    starts = find_run_starts(shard_ids)
    for start, length in zip(
        starts, np.diff(starts, append=len(shard_ids)), strict=True
    ):
        yield int(shard_ids[start]), slice(start, start + length)


def compress_bytes(data: bytes) -> bytes:
    return struct.pack("<I", len(data)) + pa.compress(data, "zstd", asbytes=True)


def decompressed(data: bytes) -> bytes:
    return pa.decompress(
        data[4:], struct.unpack_from("<I", data)[0], "zstd", asbytes=True
    )


def packed(*columns: np.ndarray) -> bytes:
    """Serialize equal-length columns of non-negative integers as compressed byte planes, at minimal width per column."""
    widths = bytes(
        (int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns
    )
    byte_planes = (
        column.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
        for column, width in zip(columns, widths, strict=True)
    )
    return compress_bytes(
        b"".join(
            [struct.pack("<IB", len(columns[0]), len(widths)), widths, *byte_planes]
        )
    )


def unpacked(data: bytes) -> np.ndarray:
    """Deserialize the output of `packed` into a matrix with one row per original column."""
    raw = decompressed(data)
    length, num_columns = struct.unpack_from("<IB", raw)
    column_bytes = np.zeros((num_columns, length, 8), np.uint8)
    offset = 5 + num_columns
    for column, width in zip(column_bytes, raw[5:offset], strict=True):
        column[:, :width] = (
            np.frombuffer(raw[offset : offset + width * length], np.uint8)
            .reshape(width, length)
            .T
        )
        offset += width * length
    return column_bytes.view("<i8").reshape(num_columns, length)


def pack_entries(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Serialize like `packed`, but delta-encode the keys, which must be non-empty and sorted ascending."""
    return struct.pack("<q", keys[0]) + packed(np.diff(keys, prepend=keys[0]), *values)


def unpack_entries(data: bytes) -> np.ndarray:
    entries = unpacked(data[8:])
    entries[0] = np.cumsum(entries[0]) + struct.unpack_from("<q", data)[0]
    return entries
