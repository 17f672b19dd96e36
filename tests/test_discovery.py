"""Test candidate key discovery and build diffs against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from playmart.definitions import with_star_views
from playmart.quality import builds, discovery, queries
from tests.support.compare import assert_rows, run_sql
from tests.support.snapshots import NAN, day, read_rows, write_snapshot

VIEWS = {
    "songplays": "facts",
    "users": "users",
    "songs": "songs",
    "artists": "artists",
    "time": "times",
}


def comparable(row: dict) -> dict:
    """Replace NaN with a sentinel so it equals itself, as in Spark. Python already treats 0.0 and -0.0 as equal."""
    return {name: "NaN" if value != value else value for name, value in row.items()}


def read_star_rows(folder: str, table: str) -> list[dict]:
    return list(
        map(
            comparable,
            run_sql(
                folder, with_star_views(f"SELECT * FROM {VIEWS[table]}")
            ).to_pylist(),
        )
    )


def brute_force_minimal_keys(rows: list[dict]) -> list[tuple]:
    distinct_rows = [dict(items) for items in {tuple(row.items()) for row in rows}]
    keys = []
    for size in range(1, len(rows[0]) + 1):
        for key in combinations(sorted(rows[0]), size):
            key_values = {tuple(row[name] for name in key) for row in distinct_rows}
            if len(key_values) == len(distinct_rows) and not any(
                set(known_key) <= set(key) for known_key, _ in keys
            ):
                keys.append((key, sum(None in key_value for key_value in key_values)))
    return [
        (
            ",".join(key),
            len(key),
            len(distinct_rows),
            null_count,
            len(rows) - len(distinct_rows),
        )
        for key, null_count in keys
    ]


def test_star_table_keys_match_brute_force(spark, snapshot):
    expected = [
        (table, *key)
        for table in VIEWS
        for key in brute_force_minimal_keys(read_star_rows(snapshot, table))
    ]
    assert_rows(queries.discover_table_keys(spark, snapshot), expected)
    table_keys = {row[:2] for row in expected}
    assert ("time", "start_time") in table_keys and not {
        ("songs", "song_id"),
        ("artists", "artist_id"),
    } & table_keys


def test_uninformative_preview_sample_still_finds_all_keys(spark, monkeypatch):
    monkeypatch.setattr(discovery, "PREVIEW_ROWS", 1)
    checked_candidates = []
    original_counterexamples = discovery._counterexamples

    def spy_counterexamples(df, candidates, columns):
        checked_candidates.extend(candidates)
        return original_counterexamples(df, candidates, columns)

    monkeypatch.setattr(discovery, "_counterexamples", spy_counterexamples)
    rng = random.Random(5)
    column_names = ["id", "count", "c0", "a b", "e", "f", "g"]
    rows = [
        [rng.choice([None, NAN, 0.0, -0.0, 1.0, 2.0, 3.0]) for _ in column_names]
        for _ in range(40)
    ] * 2
    df = spark.createDataFrame(
        rows, ", ".join(f"`{name}` double" for name in column_names)
    )
    expected = brute_force_minimal_keys(
        [comparable(dict(zip(column_names, row, strict=True))) for row in rows]
    )
    assert_rows(discovery.find_minimal_keys(df), expected)
    assert 10 < len(expected) <= len(checked_candidates) < 2 ** len(column_names) / 2


@pytest.mark.parametrize(
    "copies, expected", [(0, []), (3, [("a", 1, 1, 0, 2), ("b", 1, 1, 1, 2)])]
)
def test_empty_table_has_no_keys_and_single_distinct_row_makes_every_column_a_key(
    spark, copies, expected
):
    df = spark.range(copies).selectExpr("id", "1 AS a", "string(NULL) AS b")
    assert_rows(discovery.find_minimal_keys(df, ["a", "b"]), expected)


def test_build_diff_matches_brute_force(spark, awkward, tmp_path):
    tables_before_cutoff = {
        name: [
            row for row in read_rows(awkward, name) if row[delivery_date_col] < day(2)
        ]
        for name, delivery_date_col in (
            ("app_log", "log_date"),
            ("song_catalog", "delivered_on"),
        )
    }
    folders = (write_snapshot(tmp_path, **tables_before_cutoff), awkward)
    expected = []
    keys = (builds.FACT_KEY, ["user_id"], ["song_id"], ["artist_id"], ["start_time"])
    for table, key in zip(VIEWS, keys, strict=True):
        rows_by_key = defaultdict(lambda: ([], []))
        for side, folder in enumerate(folders):
            for row in read_star_rows(folder, table):
                rows_by_key[
                    tuple(
                        row[name] if name in key else None
                        for name in builds.KEY_COLUMNS
                    )
                ][side].append(row)
        for key_value, (old, new) in rows_by_key.items():
            if not old or not new:
                expected.append(
                    (
                        table,
                        *key_value,
                        "added" if new else "removed",
                        len(old),
                        len(new),
                        None,
                    )
                )
            elif Counter(tuple(row.values()) for row in old) != Counter(
                tuple(row.values()) for row in new
            ):
                changed_columns = sorted(
                    name
                    for name in old[0]
                    if {row[name] for row in old} != {row[name] for row in new}
                )
                expected.append(
                    (
                        table,
                        *key_value,
                        "changed",
                        len(old),
                        len(new),
                        ",".join(changed_columns),
                    )
                )
    assert {row[6] for row in expected} == {"added", "removed", "changed"}
    assert_rows(queries.diff_star_builds(spark, awkward, day(2)), expected)


def test_diff_reports_duplicate_row_with_no_changed_columns_and_does_not_create_missing_warehouse(
    spark, tmp_path
):
    old_df = spark.createDataFrame(
        [(None, 0.0), (2, NAN), (3, 0.0)], "key int, value double"
    )
    new_df = spark.createDataFrame(
        [(None, 0.0), (None, -0.0), (2, NAN), (3, -0.0)], old_df.schema
    )
    assert_rows(
        builds.diff_rows(old_df, new_df, ["key"]), [(None, "changed", 1, 2, "")]
    )
    with pytest.raises(FileNotFoundError):
        builds.diff_warehouses(spark, str(tmp_path / "old"), str(tmp_path))
    assert not list(tmp_path.iterdir())
