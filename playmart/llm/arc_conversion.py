"""Convert legacy ARC archives to WARC, deduplicating large payloads.

An ARC record is a header line ending in a length, followed by that many bytes. The header fields depend on the version
declared in the file's leading `filedesc://` record. ARC has no record ids, types or digests, so they are generated
here. The first pass builds a record index, which is used to find duplicate payloads; the second pass writes the output.
"""

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.archive_files import (
    CHUNK_BYTES,
    opened,
    batch_rows,
    split_http_response,
    write_archives,
)
from playmart.operators.joins import skew_join
from playmart.session import materialize
from playmart.sources.files import repartition_by_size, list_files
from playmart.sources.filesystem import FileSystems

# Header patterns by ARC version. Old crawlers left spaces in URLs, so matching is anchored on the IP address field.
# They also left spaces before content type parameters.
HEADER_PREFIX_PATTERN = rb"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<date>[0-9]{8,17}) (?P<type>\S+(?:(?<=[;,]) \S+)*)"
HEADER_PATTERNS = {
    1: re.compile(HEADER_PREFIX_PATTERN + rb" (?P<length>[0-9]{1,18})\r?\n"),
    2: re.compile(
        HEADER_PREFIX_PATTERN
        + rb" (?:[0-9]+|-) \S+ \S+ (?:[0-9]+|-) \S+ (?P<length>[0-9]{1,18})\r?\n"
    ),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

INDEX_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "version": pa.int32(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "http_head": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record at `offset` in the decompressed file. An empty `url` marks unreadable bytes."""

    offset: int
    version: int
    url: str = ""
    ip: str = "-"
    date: str = UNKNOWN_DATE
    content_type: str = ""
    block: bytes = b""
    problem: str | None = None

    @property
    def record_type(self) -> str:
        if self.block.startswith(b"HTTP/") or self.url.startswith("dns:"):
            return "response"
        return "warcinfo" if self.url.startswith("filedesc:") else "resource"

    def record_id(self, path: str) -> str:
        """Return a deterministic id based on the path and offset, so it is stable across both passes and reruns."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{self.offset}').urn}>"


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of an ARC file. After malformed data, parsing resumes at the next valid header line."""
    offset, version, resyncing = 0, 1, False
    try:
        while line := stream.readline():
            start, offset = offset, offset + len(line)
            is_filedesc = line.startswith(b"filedesc:")
            # A file split from a larger one has no filedesc record, so fall back to the other version's header layout.
            for header_version in (
                sorted(HEADER_PATTERNS, key=lambda v: v != version)
                if line.strip()
                else ()
            ):
                if header := HEADER_PATTERNS[header_version].fullmatch(line):
                    block = _read(stream, int(header["length"]))
                    version = (
                        int(block[:1])
                        if is_filedesc and block[:2] in (b"1 ", b"2 ")
                        else header_version
                    )
                    offset, resyncing = offset + len(block), False
                    yield _parse_record(start, version, header, block)
                    break
            else:
                if line.strip() and not resyncing:
                    resyncing = True
                    yield ArcRecord(start, version, problem="not a header line")
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield ArcRecord(offset, version, problem="damaged compression")


def _read(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, since a corrupt length may far exceed the file size and available memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_record(
    offset: int, version: int, header: re.Match, block: bytes
) -> ArcRecord:
    url = re.sub(
        rb"[^\x21-\x7e]", lambda match: b"%%%02X" % match[0][0], header["url"]
    ).decode()
    digits = header["date"].ljust(14, b"0")
    problem = None
    try:
        date = (
            datetime(
                int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2))
            ).isoformat()
            + "Z"
        )
    except ValueError:
        date, problem = UNKNOWN_DATE, "impossible date"
    if len(block) < int(header["length"]):
        problem = "truncated"
    return ArcRecord(
        offset,
        version,
        url,
        header["ip"].decode(),
        date,
        header["type"].decode("latin-1"),
        block,
        problem,
    )


def to_warc_record(record: ArcRecord, path: str, original: dict | None = None) -> bytes:
    """Serialize a record as WARC 1.1. If `original` is given, return a revisit of it with only the HTTP headers."""
    http_headers, payload = split_http_response(record.block)
    block = http_headers if original else record.block
    fields = {
        "WARC-Type": "revisit" if original else record.record_type,
        "WARC-Record-ID": record.record_id(path),
        "WARC-Date": record.date,
    }
    if record.record_type == "warcinfo":
        block = f"format: WARC File Format 1.1\r\nconverted-from: ARC {record.version} {record.url}\r\n".encode()
        fields["Content-Type"] = "application/warc-fields"
    else:
        fields["WARC-Target-URI"] = record.url
        fields["WARC-Payload-Digest"] = f"sha1:{hashlib.sha1(payload).hexdigest()}"
        fields["Content-Type"] = (
            "application/http; msgtype=response"
            if http_headers
            else record.content_type
        )
    if record.ip not in ("-", "0.0.0.0"):
        fields["WARC-IP-Address"] = record.ip
    if record.problem == "truncated":
        fields["WARC-Truncated"] = "unspecified"
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = original["url"]
        fields["WARC-Refers-To-Date"] = original["date"]
    fields["WARC-Block-Digest"] = f"sha1:{hashlib.sha1(block).hexdigest()}"
    fields["Content-Length"] = len(block)
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([f"WARC/1.1\r\n{header_lines}\r\n".encode(), block, b"\r\n\r\n"])


def index_arcs(files: DataFrame) -> DataFrame:
    """Return one row per record with its location, WARC fields and any `problem`.

    Rows for unreadable bytes have a null `record_id`.
    """
    filesystems = FileSystems(files.sparkSession)

    def to_index_row(record: ArcRecord, path: str) -> dict:
        row = {
            "path": path,
            "offset": record.offset,
            "length": len(record.block),
            "problem": record.problem,
        }
        if not record.url:
            return row
        http_headers, payload = split_http_response(record.block)
        return row | {
            "version": record.version,
            "record_id": record.record_id(path),
            "record_type": record.record_type,
            "url": record.url,
            "date": record.date,
            "http_head": http_headers.decode("latin-1"),
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha1(payload).hexdigest(),
        }

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with opened(filesystems, path) as stream:
                    yield from batch_rows(
                        (to_index_row(record, path) for record in read_arc(stream)),
                        INDEX_SCHEMA,
                    )

    return repartition_by_size(files).mapInArrow(
        index_partition, from_arrow_schema(INDEX_SCHEMA)
    )


def convert_arcs(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert the ARC files under `source` to `.warc.gz` files in the new directory `target` and return the index.

    Valid responses with identical payloads of at least `min_revisit_bytes` are deduplicated: one remains a response and
    the others become revisit records. The response with the highest `precedence` is kept. This is an expression over
    the index that defaults to the date, with ties broken by record id. Only the index is aggregated. Each file path is
    joined to its list of revisits and the file is then streamed, so archive contents are never shuffled. Input files
    may be gzipped, and hidden files are included.

    Empty, very long and duplicate records are all converted. Truncated records are flagged, invalid dates default to
    1970, and bytes between records are skipped; the index reports each `problem`. An input directory with no records
    produces an output directory with no records.
    """
    files = list_files(spark, source)
    filesystems = FileSystems(spark)
    index = materialize(index_arcs(files))
    payload_keys = ["payload_digest", "payload_bytes"]
    valid_responses = index.where("record_type = 'response' AND problem IS NULL")
    large_responses = valid_responses.where(col("payload_bytes") >= min_revisit_bytes)
    rank = col("date") if precedence is None else precedence
    original = F.max(struct(rank.alias("rank"), "record_id", "url", "date")).alias(
        "original"
    )
    duplicate_payloads = (
        large_responses.groupBy(*payload_keys)
        .agg(original, count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = skew_join(
        large_responses.select("path", "offset", "record_id", *payload_keys),
        duplicate_payloads,
        payload_keys,
    )
    duplicates_by_file = duplicates.where("record_id <> original.record_id").groupBy(
        "path"
    )
    revisits = duplicates_by_file.agg(
        collect_list(struct("offset", "original")).alias("revisits")
    )

    def convert_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for path, file_revisits in zip(
                batch["path"].to_pylist(), batch["revisits"], strict=True
            ):
                originals = {
                    revisit["offset"]: revisit["original"]
                    for revisit in file_revisits.as_py() or []
                }
                with opened(filesystems, path) as stream:
                    records = (record for record in read_arc(stream) if record.url)
                    yield from (
                        to_warc_record(record, path, originals.get(record.offset))
                        for record in records
                    )

    write_archives(
        repartition_by_size(materialize(files.join(revisits, "path", "left"))),
        convert_partition,
        target,
    )
    return index
