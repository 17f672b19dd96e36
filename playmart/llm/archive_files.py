"""Read and write web archive files. Files are streamed within tasks, so they can be of any size."""

import gzip
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.sources.filesystem import FileSystems
from playmart.sources.storage import StoragePath

GZIP_MAGIC = b"\x1f\x8b"
COMPRESSION_LEVEL = 1
CHUNK_BYTES = 1 << 20
CHUNKS_PER_FILE = 64
ROWS_PER_BATCH = 1024


@contextmanager
def opened(systems: FileSystems, path: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it has the gzip magic bytes, regardless of its extension."""
    with systems.open(path) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(GZIP_MAGIC)
            else stream
        )


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. Non-HTTP input is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    crlf_pos = block.find(b"\r\n\r\n")
    lf_pos = block.find(b"\n\n", 0, len(block) if crlf_pos < 0 else crlf_pos)
    header_end = (
        lf_pos + 2 if lf_pos >= 0 else crlf_pos + 4 if crlf_pos >= 0 else len(block)
    )
    return block[:header_end], block[header_end:]


def batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches bounded by row count and by total `length` in bytes."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += row["length"]
        if len(buffer) == ROWS_PER_BATCH or buffered_bytes >= 8 * CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def write_archives(
    df: DataFrame,
    serialize_records: Callable[[Iterable[pa.RecordBatch]], Iterator[bytes]],
    output_dir: str,
    suffix: str = ".warc.gz",
) -> None:
    """Serialize each partition of `df` to records and write them to a new directory, one gzip member per record.

    Spark's text writer commits the files, so task retries leave no partial output. It passes bytes through unchanged
    but appends a separator to every value. The separator is set to the zero byte, which is also the last byte of any
    gzip member under 16 MB. The committed files are then renamed with `suffix` so other tools recognize their format.
    """

    def build_chunk(members: list[bytes]) -> pa.RecordBatch:
        if members[-1][-1]:
            members.append(zlib.compress(b"", wbits=31))
        return pa.record_batch(
            {"chunk": pa.array([b"".join(members)[:-1]], pa.binary())}
        )

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members, buffered_bytes = [], 0
        for record in serialize_records(batches):
            members.append(zlib.compress(record, COMPRESSION_LEVEL, wbits=31))
            buffered_bytes += len(members[-1])
            if buffered_bytes >= CHUNK_BYTES:
                yield build_chunk(members)
                members, buffered_bytes = [], 0
        if members:
            yield build_chunk(members)

    chunks = df.mapInArrow(compress_partition, "chunk binary").select(
        col("chunk").cast("string")
    )
    chunks.write.options(
        lineSep="\0", compression="none", maxRecordsPerFile=CHUNKS_PER_FILE
    ).text(output_dir)
    output_path = StoragePath(df.sparkSession, output_dir)
    for name in output_path.children():
        if name.startswith("part-"):
            (output_path / name).rename(
                output_path / (name.removesuffix(".txt") + suffix)
            )
