"""Tests for warehouse table lifecycle and the atomicity and idempotency of writes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, date_from_unix_date, lit, raise_error, when

from playmart import Warehouse
from playmart.maintenance.deletion import delete_keys, delete_where
from playmart.plans.etl import reset_warehouse, get_row_counts
from playmart.schemas import USERS, WAREHOUSE_TABLES, Table, to_ddl
from playmart.session import SHARED_FOLDER_SETTING, materialize
from playmart.sources import warehouse as storage
from playmart.sources.storage import StoragePath
from tests.support.compare import assert_rows
from tests.support.stops import in_new_session, stopping

NUMBERS_TABLE = Table("numbers", {"n": "bigint"}, key="n")
DAILY_TABLE = Table("daily", {"day": "date", "n": "bigint"}, day="day", by_load=False)


def numbers(spark, *bounds):
    return spark.range(*bounds, numPartitions=2).toDF("n")


def make_failing_df(spark):
    """Return a DataFrame whose last task fails after another task has written its file."""
    return numbers(spark, 100).select(
        when(col("n") < 99, col("n")).otherwise(raise_error("stop")).alias("n")
    )


def read_stored_numbers(warehouse, table=NUMBERS_TABLE) -> list[int]:
    return sorted(row.n for row in warehouse.read(table).collect())


def folder(warehouse) -> Path:
    return Path(warehouse.location.removeprefix("file:"))


def test_reset_creates_empty_tables_with_expected_schemas_and_keys(spark, warehouse):
    warehouse.create(USERS)
    warehouse.append(
        USERS,
        spark.createDataFrame([(1, "Al", "Fox", "M", "free")], to_ddl(USERS.columns)),
    )
    for _ in range(2):
        reset_warehouse(warehouse)
        assert_rows(
            get_row_counts(warehouse), [(table.name, 0) for table in WAREHOUSE_TABLES]
        )
    for table in WAREHOUSE_TABLES:
        assert dict(warehouse.read(table).dtypes) == table.columns
    keys = [warehouse.declared_key(table) for table in WAREHOUSE_TABLES]
    assert keys == [
        None,
        None,
        "songplay_id",
        "user_id",
        "song_id",
        "artist_id",
        "start_time",
    ]
    assert not list(folder(warehouse).rglob("*.parquet"))


def test_reset_preserves_unrelated_tables_and_files(spark, warehouse):
    warehouse.create(NUMBERS_TABLE)
    warehouse.append(NUMBERS_TABLE, numbers(spark, 3))
    (folder(warehouse) / "notes.txt").write_text("keep")
    reset_warehouse(warehouse)
    assert read_stored_numbers(warehouse) == [0, 1, 2]
    assert (folder(warehouse) / "notes.txt").read_text() == "keep"


def test_reset_does_not_drop_unmanaged_directory(spark, tmp_path):
    (tmp_path / "users").mkdir()
    (tmp_path / "users" / "precious.txt").write_text("keep")
    with pytest.raises(PySparkException, match="LOCATION_ALREADY_EXISTS"):
        reset_warehouse(Warehouse(spark, str(tmp_path)))
    assert (tmp_path / "users" / "precious.txt").read_text() == "keep"


def test_create_and_drop_are_idempotent(spark, warehouse):
    warehouse.drop(NUMBERS_TABLE)
    warehouse.create(NUMBERS_TABLE)
    warehouse.append(NUMBERS_TABLE, numbers(spark, 2))
    warehouse.append(NUMBERS_TABLE, numbers(spark, 2))
    warehouse.create(NUMBERS_TABLE)
    assert read_stored_numbers(warehouse) == [0, 0, 1, 1]
    warehouse.drop(NUMBERS_TABLE)
    assert (
        not warehouse.exists(NUMBERS_TABLE)
        and not (folder(warehouse) / "numbers").exists()
    )


def test_append_overwrites_same_load_id_and_commits_nothing_on_failure(
    spark, warehouse
):
    warehouse.create(NUMBERS_TABLE)
    warehouse.append(NUMBERS_TABLE, numbers(spark, 2), "first")
    warehouse.append(NUMBERS_TABLE, numbers(spark, 5, 6), "second")
    warehouse.append(NUMBERS_TABLE, numbers(spark, 5, 7), "second")
    for load_id in ("second", "third"):
        with pytest.raises(PySparkException):
            warehouse.append(NUMBERS_TABLE, make_failing_df(spark), load_id)
    assert read_stored_numbers(warehouse) == [0, 1, 5, 6]


def test_rejects_path_traversal_in_load_id(spark, warehouse):
    with pytest.raises(ValueError, match="load id"):
        warehouse.mark_finished(NUMBERS_TABLE, "../other")


@pytest.mark.parametrize("location", ["plain", "with space", "50% é"])
def test_replace_supports_reading_from_target_table(spark, tmp_path, location):
    warehouse = Warehouse(spark, str(tmp_path / location))
    warehouse.replace(NUMBERS_TABLE, numbers(spark, 4))
    warehouse.mark_finished(NUMBERS_TABLE, "earlier")
    warehouse.replace(
        NUMBERS_TABLE, warehouse.read(NUMBERS_TABLE, bookkeeping=True).filter("n > 1")
    )
    assert read_stored_numbers(warehouse) == [2, 3]
    assert (
        warehouse.is_finished(NUMBERS_TABLE, "earlier")
        and warehouse.declared_key(NUMBERS_TABLE) == "n"
    )
    warehouse.replace(NUMBERS_TABLE, numbers(spark, 0))
    assert read_stored_numbers(warehouse) == []
    assert [path.name for path in folder(warehouse).iterdir()] == ["numbers"]


@pytest.mark.parametrize(
    "table", [NUMBERS_TABLE, DAILY_TABLE], ids=["by load", "by day"]
)
@pytest.mark.parametrize("new_catalog", [False, True])
def test_replace_after_reopen_preserves_overlapping_partitions(
    spark, warehouse, table, new_catalog
):
    warehouse.replace(table, numbers(spark, 4).withColumn("day", lit(date(2025, 1, 1))))
    warehouse_dir = folder(warehouse)
    reopened = Warehouse(
        spark,
        str(
            warehouse_dir.rename(warehouse_dir.with_name("moved"))
            if new_catalog
            else warehouse_dir
        ),
    )
    for min_value in (1, 2):
        reopened.replace(
            table, reopened.read(table, bookkeeping=True).filter(col("n") >= min_value)
        )
        assert read_stored_numbers(reopened, table) == list(range(min_value, 4))


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    warehouse.replace(NUMBERS_TABLE, numbers(spark, 2))
    with pytest.raises(PySparkException):
        warehouse.replace(NUMBERS_TABLE, make_failing_df(spark))
    assert read_stored_numbers(warehouse) == [0, 1]
    warehouse.replace(NUMBERS_TABLE, numbers(spark, 7, 8))
    assert read_stored_numbers(warehouse) == [7]


@pytest.mark.parametrize(
    "renames_before_stop, expected", [(0, [0, 1]), (1, [7]), (2, [7])]
)
def test_replace_is_atomic_when_interrupted_during_swap(
    spark, warehouse, monkeypatch, renames_before_stop, expected
):
    warehouse.replace(NUMBERS_TABLE, numbers(spark, 2))
    original_rename = warehouse._rename
    completed_renames = []

    def rename_then_interrupt(*names):
        if len(completed_renames) < renames_before_stop:
            completed_renames.append(original_rename(*names))
        if len(completed_renames) == renames_before_stop:
            raise KeyboardInterrupt

    monkeypatch.setattr(warehouse, "_rename", rename_then_interrupt)
    with pytest.raises(KeyboardInterrupt):
        warehouse.replace(NUMBERS_TABLE, numbers(spark, 7, 8))
    # Simulate a new session by moving the directory to a path that has no catalog entry.
    reopened = Warehouse(
        spark, str(folder(warehouse).rename(folder(warehouse).with_name("it's moved")))
    )
    assert read_stored_numbers(reopened) == expected
    reopened.replace(NUMBERS_TABLE, numbers(spark, 9, 10))
    assert read_stored_numbers(reopened) == [9]
    assert [path.name for path in folder(reopened).iterdir()] == ["numbers"]


def test_reopen_picks_up_changes_from_another_session(spark, warehouse, tmp_path):
    warehouse.create(NUMBERS_TABLE, DAILY_TABLE)
    warehouse.append(NUMBERS_TABLE, numbers(spark, 2), "old")
    # Move the directory so writes go through a separate catalog entry, leaving this warehouse's entry stale.
    warehouse_dir = folder(warehouse)
    other_warehouse = Warehouse(
        spark, str(warehouse_dir.rename(tmp_path / "elsewhere"))
    )
    other_warehouse.replace(NUMBERS_TABLE, numbers(spark, 5, 7))
    other_warehouse.drop(DAILY_TABLE)
    other_warehouse.create(USERS)
    folder(other_warehouse).rename(warehouse_dir)
    reopened = Warehouse(spark, warehouse.location)
    assert read_stored_numbers(reopened) == [5, 6]
    assert reopened.exists(USERS) and not reopened.exists(DAILY_TABLE)


def test_replace_days_leaves_other_partitions_unchanged(spark, warehouse):
    def make_daily_df(*pairs):
        return spark.createDataFrame(
            [(date(1970, 1, 1 + day), n) for day, n in pairs],
            to_ddl(DAILY_TABLE.columns),
        )

    warehouse.create(DAILY_TABLE)
    warehouse.replace_days(DAILY_TABLE, make_daily_df((0, 1), (1, 2), (2, 3)))
    original_files = set((folder(warehouse) / "daily" / "day=1970-01-01").iterdir())
    warehouse.replace_days(
        DAILY_TABLE, make_daily_df((1, 20), (3, 40)), clearing={1, 2, 9}
    )
    assert read_stored_numbers(warehouse, DAILY_TABLE) == [1, 20, 40]
    assert (
        set((folder(warehouse) / "daily" / "day=1970-01-01").iterdir())
        == original_files
    )
    assert [row.n for row in warehouse.read_days(DAILY_TABLE, {3, 4}).collect()] == [40]


def test_replace_days_writes_and_clears_extreme_date_partitions(spark, warehouse):
    epoch_days = {-810_000, -1, 20_000_000}
    df = spark.createDataFrame([(day,) for day in epoch_days], "n bigint").withColumn(
        "day", date_from_unix_date("n")
    )
    warehouse.create(DAILY_TABLE)
    warehouse.replace_days(DAILY_TABLE, df)
    assert {
        row.n
        for row in warehouse.read_days(DAILY_TABLE, epoch_days).select("n").collect()
    } == epoch_days
    warehouse.replace_days(DAILY_TABLE, df.filter("n = -1"), clearing=epoch_days)
    assert read_stored_numbers(warehouse, DAILY_TABLE) == [-1]


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(numbers(spark, 3)).inputFiles()
    assert files and (
        shared_dir is None
        or all(shared_dir.removeprefix("file:") in path for path in files)
    )


@pytest.mark.parametrize(
    "stop_before, expected", [("_plan.json", range(8)), ("load_id=b", [0, 2, 6, 7])]
)
def test_interrupted_delete_is_atomic_across_loads(
    spark, warehouse, monkeypatch, stop_before, expected
):
    warehouse.create(NUMBERS_TABLE)
    for start, load_id in zip((0, 2, 4, 6), "abcd", strict=True):
        warehouse.append(NUMBERS_TABLE, numbers(spark, start, start + 2), load_id)
    original_revision = warehouse.revisions(NUMBERS_TABLE)["d"]
    with stopping(
        monkeypatch,
        StoragePath,
        "rename",
        lambda target: str(target).endswith(stop_before),
    ):
        delete_where(
            warehouse, NUMBERS_TABLE, col("n").isin(1, 3, 4, 5), finishing=["done"]
        )
    reopened = in_new_session(warehouse)
    assert read_stored_numbers(reopened) == list(expected) and reopened.is_finished(
        NUMBERS_TABLE, "done"
    ) == (1 not in expected)
    delete_keys(reopened, NUMBERS_TABLE, col("n"), numbers(spark, 1, 6))
    assert (
        read_stored_numbers(reopened) == [0, 6, 7]
        and reopened.revisions(NUMBERS_TABLE)["d"] == original_revision
    )
    assert [path.name for path in folder(reopened).iterdir()] == ["numbers"]


def test_deletes_rows_from_null_date_partition(spark, warehouse):
    rows = [(None, 1), (None, 2), (date(2025, 1, 1), 3)]
    warehouse.replace(
        DAILY_TABLE, spark.createDataFrame(rows, to_ddl(DAILY_TABLE.columns))
    )
    for value_to_delete in (1, 2):
        delete_where(warehouse, DAILY_TABLE, col("n") == value_to_delete)
        assert read_stored_numbers(warehouse, DAILY_TABLE) == list(
            range(value_to_delete + 1, 4)
        )


def test_compaction_skips_named_loads_and_large_compacted_loads(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "SETTLED_ROWS", 10)
    warehouse.create(NUMBERS_TABLE)
    warehouse.append(NUMBERS_TABLE, numbers(spark, 1), "named")
    revisions = []
    for batch_id, bounds in enumerate([(1, 11), (11, 12), (12, 13)]):
        warehouse.append(
            NUMBERS_TABLE,
            numbers(spark, *bounds),
            storage.batch_load_id("test", batch_id),
        )
        warehouse.compact(NUMBERS_TABLE)
        revisions.append(warehouse.revisions(NUMBERS_TABLE))
    assert read_stored_numbers(warehouse) == list(range(13))
    assert revisions[0].items() < revisions[2].items() and len(revisions[2]) == 3
