"""Executor-side file operations: list directories and read or hash files using Arrow file systems.

Paths are unescaped Hadoop-style URIs. Arrow supports local disks, HDFS, S3, Google Cloud Storage and Azure. S3 uses
the Spark session's keys, role, region and endpoint; the others use their default credential lookup.
"""

import hashlib
import io
import re
import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

URI = re.compile(
    r"(?P<scheme>[^:/]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Maps Arrow S3 option names to Hadoop config keys.
S3_SETTINGS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "role_arn": "fs.s3a.assumed.role.arn",
    "region": "fs.s3a.endpoint.region",
    "endpoint_override": "fs.s3a.endpoint",
}
# Compression codecs by file extension.
CODECS = {
    "gz": "gzip",
    "deflate": "gzip",
    "bz2": "bz2",
    "zst": "zstd",
    "lz4": "lz4",
    "snappy": "snappy",
}
# Marker, metadata and in-progress files created by Spark, Hadoop and desktop file managers.
MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(common_)?metadata|_(started|committed)_.*|\.spark-staging-.*|\.DS_Store"
    r"|\..*\.crc|.*\._COPYING_"
)
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
LINE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "number": pa.int64(),
        "record": pa.binary(),
    }
)
# Maximum number of directories a task lists per input directory before returning the rest for redistribution.
FOLDERS_PER_START = 32
CHUNK_BYTES = 4 << 20
# Small files are opened concurrently because object store latency outweighs their transfer time.
MAX_OPEN_FILES = 4


class FileSystems:
    """Access files by URI. Instances are created on the driver and connect lazily in each task."""

    def __init__(self, spark: SparkSession):
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self.s3_options = {
            name: value
            for name, key in S3_SETTINGS.items()
            if (value := hadoop_conf.get(key))
        }
        self._connected: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a URI to its file system and the path within it."""
        scheme, authority, path = URI.fullmatch(uri).groups("")
        scheme = ARROW_SCHEMES.get(scheme, scheme)
        if (scheme, authority) not in self._connected:
            if scheme == "s3" and self.s3_options:
                self._connected[scheme, authority] = (
                    fs.S3FileSystem(**self.s3_options),
                    authority,
                )
            else:
                self._connected[scheme, authority] = fs.FileSystem.from_uri(
                    f"{scheme}://{authority}/"
                )
        filesystem, root = self._connected[scheme, authority]
        return filesystem, root.rstrip("/") + path

    def open(self, uri: str, start: int = 0, codec: str | None = None) -> BinaryIO:
        """Open a file at byte offset `start`, or decompress it from the beginning with `codec`."""
        filesystem, path = self.locate(uri)
        stream = (
            filesystem.open_input_file(path)
            if start
            else filesystem.open_input_stream(path, codec)
        )
        if start:
            stream.seek(start)
        return io.BufferedReader(stream, 1 << 16)

    def entries(
        self, dir_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """List each `path` breadth-first, yielding the data files found and the directories still pending.

        At most `FOLDERS_PER_START` directories are listed per `path`. Only top-level names starting with `stem` match.
        """
        for root in _iter_rows(dir_batches):
            pending_dirs, entries = deque([(root["path"], root["stem"])]), []
            for _ in range(FOLDERS_PER_START):
                if not pending_dirs:
                    break
                dir_uri, name_prefix = pending_dirs.popleft()
                filesystem, path = self.locate(dir_uri)
                for entry in filesystem.get_file_info(fs.FileSelector(path)):
                    if entry.base_name.startswith(
                        name_prefix
                    ) and not MARKER_FILE_PATTERN.fullmatch(entry.base_name):
                        uri = f"{dir_uri.rstrip('/')}/{entry.base_name}"
                        if entry.type == fs.FileType.Directory:
                            pending_dirs.append((uri, ""))
                        elif entry.is_file:
                            entries.append(_to_file_entry(uri, entry))
            entries += [
                {"path": dir_uri, "is_folder": True} for dir_uri, _ in pending_dirs
            ]
            yield pa.RecordBatch.from_pylist(entries, ENTRY_SCHEMA)

    def single_entries(
        self, file_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Like `entries`, but for paths that point to individual files."""
        for file in _iter_rows(file_batches):
            filesystem, path = self.locate(file["path"])
            yield pa.RecordBatch.from_pylist(
                [_to_file_entry(file["path"], filesystem.get_file_info(path))],
                ENTRY_SCHEMA,
            )

    def lines(
        self, split_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the LF-delimited lines that start in each split (`path`, `start`, `end`), numbered per split."""
        for split in _iter_rows(split_batches):
            path = split["path"]
            start = split["start"]
            line_no = 1
            with self.open(path, max(start - 1, 0), _infer_codec(path)) as stream:
                position = start - 1 + len(stream.readline()) if start else 0
                while position < split["end"] and (
                    chunk := stream.read(min(CHUNK_BYTES, split["end"] - position))
                ):
                    chunk += b"" if chunk.endswith(b"\n") else stream.readline()
                    text = chunk if position else chunk.removeprefix(BYTE_ORDER_MARK)
                    records = text.removesuffix(b"\n").split(b"\n")
                    split_columns = [
                        pa.repeat(path, len(records)),
                        pa.repeat(start, len(records)),
                    ]
                    yield pa.record_batch(
                        [
                            *split_columns,
                            range(line_no, line_no + len(records)),
                            records,
                        ],
                        schema=LINE_SCHEMA,
                    )
                    position, line_no = position + len(chunk), line_no + len(records)

    def contents(
        self, file_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Append a `record` column with each file's full content as bytes."""

        def read_content(uri: str) -> bytes:
            filesystem, path = self.locate(uri)
            with filesystem.open_input_stream(path, _infer_codec(uri)) as stream:
                return b"".join(iter(lambda: stream.read(1 << 16), b""))

        return _append_file_column(
            file_batches, pa.field("record", pa.binary()), read_content
        )

    def digests(
        self, file_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Append a `digest` column with the SHA-256 hash of each file's content."""

        def compute_digest(uri: str) -> str:
            with self.open(uri, codec=_infer_codec(uri)) as stream:
                return hashlib.file_digest(stream, "sha256").hexdigest()

        return _append_file_column(
            file_batches, pa.field("digest", pa.string()), compute_digest
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _infer_codec(path: str) -> str | None:
    return CODECS.get(path.rpartition(".")[2])


def _to_file_entry(uri: str, file_info: fs.FileInfo) -> dict:
    return {
        "path": uri,
        "size": file_info.size,
        "modified": file_info.mtime_ns,
        "is_folder": False,
    }


def _append_file_column(
    file_batches: Iterable[pa.RecordBatch],
    field: pa.Field,
    read_fn: Callable[[str], object],
) -> Iterator[pa.RecordBatch]:
    """Append the result of `read_fn` for each `path` as a column, limiting batches by cumulative file `size`."""
    with ThreadPoolExecutor(MAX_OPEN_FILES) as pool:
        for batch in file_batches:
            start, chunk_bytes = 0, 0
            for end, size in enumerate(batch["size"].to_pylist(), 1):
                chunk_bytes += size
                if chunk_bytes >= CHUNK_BYTES or end == len(batch):
                    chunk = batch[start:end]
                    paths = chunk["path"].to_pylist()
                    # Read local files sequentially: dispatching to a thread takes longer than reading a small file.
                    map_fn = (
                        map
                        if all(path.startswith("file:") for path in paths)
                        else pool.map
                    )
                    yield chunk.append_column(
                        field, pa.array(map_fn(read_fn, paths), field.type)
                    )
                    start, chunk_bytes = end, 0
