"""Read WARC archives."""

import hashlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.llm.archive_files import opened, batch_rows, split_http_response
from playmart.operators.joins import skew_join
from playmart.sources.files import repartition_by_size, list_files
from playmart.sources.filesystem import FileSystems

# Maps output columns to the WARC header fields they are copied from.
HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}
CONTENT_COLUMNS = {
    "length": pa.int64(),
    "http_head": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Raises ValueError on malformed or truncated records.
    """
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields.get("content-length", ""))
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"The record {fields.get('warc-record-id')} ends early")
        yield fields, block


def read_warc_records(
    spark: SparkSession, folder: str, include_payload: bool = True
) -> DataFrame:
    """Return one row per record under `folder`: main header fields, `http_head`, and stored payload size and SHA-1.

    The `payload` column is controlled by `include_payload` because Spark cannot prune columns returned from Python.
    """
    columns = (
        dict.fromkeys(HEADER_FIELDS, pa.string())
        | CONTENT_COLUMNS
        | ({"payload": pa.binary()} if include_payload else {})
    )
    schema = pa.schema(columns)
    filesystems = FileSystems(spark)

    def parse_record(fields: dict[str, str], block: bytes) -> dict:
        http_head, payload = split_http_response(block)
        return {column: fields.get(name) for column, name in HEADER_FIELDS.items()} | {
            "length": len(block),
            "http_head": http_head.decode("latin-1"),
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha1(payload).hexdigest(),
            "payload": payload,
        }

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with opened(filesystems, path) as stream:
                    yield from batch_rows(
                        (parse_record(*record) for record in read_warc(stream)), schema
                    )

    return repartition_by_size(list_files(spark, folder)).mapInArrow(
        read_files, from_arrow_schema(schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add an `original` struct to persisted `read_warc_records` output, holding the record that has the payload.

    This is the referenced record for a revisit, and the record itself otherwise.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit).withColumn(
        "original", struct(*records.columns)
    )
    originals = non_revisits.select(col("record_id").alias("refers_to"), "original")
    return non_revisits.unionByName(
        skew_join(records.where(is_revisit), originals, ["refers_to"], "left")
    )
