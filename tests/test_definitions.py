"""Consistency tests for named queries and the SQL definitions whose results they must match."""

from pathlib import Path

import pytest

import playmart
from playmart.cli import discover_queries
from playmart.definitions import STAR_VIEWS_PATH, STREAMING_SQL_DIR, definition

QUERIES_WITH_DEFINITIONS = {
    name: query for name, query in discover_queries().items() if definition(query)
}


def test_every_sql_file_belongs_to_a_query():
    sql_file_stems = {
        path.stem
        for path in Path(playmart.__file__).parent.rglob("*.sql")
        if path.parent != STREAMING_SQL_DIR
    }
    assert sql_file_stems == {*QUERIES_WITH_DEFINITIONS, STAR_VIEWS_PATH.stem}
