"""Map JSON fields to table columns, using a JSONPaths manifest or matching by name."""

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from playmart.schemas import Table
from playmart.sources.storage import StoragePath

# JSON keys of an app log record, in staging column order.
LOG_KEYS = (
    "artist",
    "auth",
    "firstName",
    "gender",
    "itemInSession",
    "lastName",
    "length",
    "level",
    "location",
    "method",
    "page",
    "registration",
    "sessionId",
    "song",
    "status",
    "ts",
    "userAgent",
    "userId",
)

_KEY_STEP = r"""\.([^.\[\]'"*\s]+)|\['([^']+)'\]|\["([^"]+)"\]"""
_PATH_PATTERN = re.compile(rf"\$(?:{_KEY_STEP})(?P<inner>(?:{_KEY_STEP}|\[\d+\])*)")


class ManifestError(ValueError):
    """Raised when a manifest is malformed or does not match the table."""


class FieldPath(NamedTuple):
    """A field's location: a top-level record key and a JSONPath relative to that key's value."""

    key: str
    inner: str = "$"


def paths_from_keys(keys: Sequence[str]) -> list[FieldPath]:
    """Return field paths that map the given top-level keys to columns by position."""
    return [FieldPath(key) for key in keys]


def paths_from_column_names(table: Table) -> list[FieldPath]:
    """Return field paths that map each column to the top-level key with exactly the same name."""
    return paths_from_keys(list(table.columns))


def parse_manifest(text: str, table: Table) -> list[FieldPath]:
    """Parse a `{"jsonpaths": [...]}` manifest, whose paths map to the table's columns by position.

    Paths use dot or bracket notation and can select nested fields and array items: `$['userId']`, `$.device.tags[0]`.
    """
    try:
        paths = json.loads(text)["jsonpaths"]
    except (ValueError, TypeError, KeyError) as error:
        raise ManifestError(
            "A manifest is one JSON object with a 'jsonpaths' array"
        ) from error
    if not isinstance(paths, list) or len(paths) != len(table.columns):
        raise ManifestError(
            f"{table.name} needs an array of {len(table.columns)} paths, one per column"
        )
    return [_parse_field_path(path) for path in paths]


def read_manifest(spark: SparkSession, uri: str, table: Table) -> list[FieldPath]:
    return parse_manifest(StoragePath(spark, uri).read_text(), table)


def _parse_field_path(path: object) -> FieldPath:
    match = _PATH_PATTERN.fullmatch(path) if isinstance(path, str) else None
    if match is None:
        raise ManifestError(f"{path!r} is not a path to a single field")
    return FieldPath(match[1] or match[2] or match[3], "$" + match["inner"])
