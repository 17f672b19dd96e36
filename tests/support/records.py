"""Reference implementation of record validation using Python's JSON parser, to cross-check the ETL loads."""

import json
import math
import re
from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, Table
from playmart.sources.manifest import LOG_KEYS
from tests.support.snapshots import read_rows

INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}
JSON_KEYS_BY_TABLE = {
    STAGING_EVENTS.name: LOG_KEYS,
    STAGING_SONGS.name: tuple(STAGING_SONGS.columns),
}


class JsonObjectPairs(list):
    """A JSON object stored as (key, value) pairs, preserving duplicate keys."""


class ValidationResult(NamedTuple):
    outcome: str
    column: str | None = None
    row: tuple | None = None


class ValidatedRecord(NamedTuple):
    table: Table
    path: str
    line_no: int
    text: str
    verdict: ValidationResult


def _reject_constant(constant: str) -> None:
    raise ValueError(constant)


def parse_object(text: str) -> dict | None:
    """Parse a JSON object into a dict. Return None for invalid JSON, non-objects and duplicate top-level keys."""
    try:
        value = json.loads(
            text,
            object_pairs_hook=JsonObjectPairs,
            parse_int=Decimal,
            parse_float=Decimal,
            parse_constant=_reject_constant,
        )
    except ValueError:
        return None
    return (
        dict(value)
        if isinstance(value, JsonObjectPairs) and len(dict(value)) == len(value)
        else None
    )


def _parse_number(value: object, dtype: str) -> float | int | None:
    if value == "":
        return None
    if isinstance(value, str) and re.fullmatch(
        r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", value
    ):
        value = Decimal(value)
    if not isinstance(value, Decimal) or not math.isfinite(float(value)):
        raise ValueError(value)
    if dtype == "double":
        return float(value)
    limit = 2 ** (INTEGER_BITS[dtype] - 1)
    if not -limit <= value < limit or value != int(value):
        raise ValueError(value)
    return int(value)


def validate_record(
    text: str, table: Table, keys: Sequence[str] | None = None
) -> ValidationResult:
    if not text.strip(" \t\r\n"):
        return ValidationResult("blank")
    fields = parse_object(text)
    if fields is None:
        return ValidationResult("malformed")
    row = []
    for (column, dtype), key in zip(
        table.columns.items(), keys or JSON_KEYS_BY_TABLE[table.name], strict=True
    ):
        value = fields.get(key)
        if value is not None and dtype == "string":
            if not isinstance(value, str):
                return ValidationResult("bad_value", column)
            if len(value.encode()) > table.width(column):
                return ValidationResult("too_wide", column)
        elif value is not None:
            try:
                value = _parse_number(value, dtype)
            except ValueError:
                return ValidationResult("bad_value", column)
        row.append(value)
    return ValidationResult("good", None, tuple(row))


def validate_snapshot(snapshot_dir: Path | str) -> list[ValidatedRecord]:
    """Return every raw record in a snapshot with its validation result."""
    records = [
        (STAGING_EVENTS, row["path"], row["line_no"], row["line"])
        for row in read_rows(snapshot_dir, "log_lines")
    ]
    records += [
        (STAGING_SONGS, row["path"], 1, row["body"])
        for row in read_rows(snapshot_dir, "song_files")
    ]
    return [
        ValidatedRecord(table, path, line_no, text, validate_record(text, table))
        for table, path, line_no, text in records
    ]


def valid_rows(records: Sequence[ValidatedRecord], table: Table) -> list[tuple]:
    return [
        record.verdict.row
        for record in records
        if record.table == table and record.verdict.outcome == "good"
    ]


def invalid_records(records: Sequence[ValidatedRecord]) -> list[ValidatedRecord]:
    return [
        record for record in records if record.verdict.outcome not in ("good", "blank")
    ]
