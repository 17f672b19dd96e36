"""Managed Parquet tables in a Spark database with a dedicated storage location.

Writes are idempotent and recoverable after a crash, given a single writer and a file system with atomic directory
renames. Data is only deleted through the Spark catalog, and only from tables that this class created.

Each table directory stores the table definition, which later sessions use to discover and register the table.
Dates are passed as epoch days, since a malformed timestamp can fall outside the range of Python's dates.
"""

import dataclasses
import hashlib
import itertools
import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence, Set
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    pmod,
    regexp_extract,
    to_date,
    unix_date,
)

from playmart.functions.sql import quote_literal
from playmart.functions.times import date_in_days
from playmart.operators.codes import Codebook
from playmart.schemas import (
    LOAD_ID,
    SOURCE_FILE,
    STAGED_ON,
    STARTED_ON,
    Layout,
    Table,
    to_ddl,
)
from playmart.session import FILE_BYTES_PER_TASK, cached, new_scratch_path, stored
from playmart.sources.journal import Journal
from playmart.sources.storage import StoragePath

DEFINITION_FILE = "_table.json"
FINISHED_FOLDER = "_finished"
MERGED_FILE = "_merged.json"
ORIGINS_FILE = "_origins.json"
GENERATIONS_FOLDER = "_generations"
PENDING_FOLDER = "_pending"
JOURNALS_FOLDER = "_journals"
PLAN_FILE = "_plan.json"
KEY_PROPERTY = "playmart.declared_key"
NEXT_SUFFIX = "__next"
OLD_SUFFIX = "__old"
PATCH_SUFFIX = "__patch"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark includes the same UUID in the name of every file from a single write.
WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")
# The load ID of a streaming micro-batch. Only a stream's latest batch can be replayed.
BATCH_ID_PATTERN = re.compile(
    r"stream\.(?P<stream>.+)\.(?P<number>[0-9]+)(?P<suffix>-\w+)?"
)
COMPACTED = "compacted"
REVISION = "revision"
# Later compactions skip a compacted load with at least this many rows.
SETTLED_ROWS = 1_000_000
CODEC_SETTING = "spark.sql.parquet.compression.codec"
DEFAULT_CODEC = "zstd"
# Parquet v2 delta-encodes IDs and timestamps. Row groups are kept small because they cannot be split across tasks.
FILE_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(FILE_BYTES_PER_TASK),
}

# A partition spec: maps each partition column to its value as a string.
Partition = dict[str, str]


def new_load_id() -> str:
    """Return a unique load ID that sorts by start time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def batch_load_id(stream_name: str, number: int) -> str:
    return f"stream.{stream_name}.{number}"


def _latest_batch_ids(load_ids: Set[str]) -> list[str]:
    batches = sorted(
        map(BATCH_ID_PATTERN.fullmatch, load_ids),
        key=lambda batch: int(batch["number"]),
    )
    return sorted(
        {(batch["stream"], batch["suffix"]): batch[0] for batch in batches}.values()
    )


def collect_epoch_days(df: DataFrame, day: Column | str) -> set[int]:
    """Collect a column's distinct dates as epoch days. The result size is bounded by the date range."""
    return {row[0] for row in df.select(unix_date(day)).distinct().collect()} - {None}


def collect_partitions(table: Table, df: DataFrame) -> list[Partition]:
    """Collect the table partitions that the rows of `df` belong to."""
    return [
        row.asDict()
        for row in df.select(*_partition_values(table)).distinct().collect()
    ]


def in_partitions(table: Table, partitions: list[Partition]) -> Column:
    """Return a predicate that matches the given partitions and supports partition pruning."""
    partition_keys = [
        "/".join(spec[column] for column in table.partition_columns)
        for spec in partitions
    ]
    return concat_ws("/", *_partition_values(table)).isin(partition_keys)


def net_changes(table: Table, changes_df: DataFrame) -> DataFrame:
    """Sum a signed table's deltas for each distinct row, dropping rows that net to zero."""
    grouped = changes_df.groupBy(
        *(name for name in table.columns if name != table.signed)
    )
    return grouped.agg(F.sum(table.signed).alias(table.signed)).filter(
        col(table.signed) != 0
    )


def _partition_values(table: Table) -> list[Column]:
    string_cols = {name: col(name).cast("string") for name in table.partition_columns}
    return [
        coalesce(column, lit(NULL_PARTITION)).alias(name)
        for name, column in string_cols.items()
    ]


def _parse_partition_path(folder: str) -> Partition:
    return dict(map(unquote, segment.split("=", 1)) for segment in folder.split("/"))


def _storage_clauses(table: Table, codec: str) -> list[str]:
    """Build the storage clauses of CREATE TABLE. `codec` is used if the layout specifies no compression."""

    def format_columns(columns: Sequence[str]) -> str:
        return ", ".join(f"`{name}`" for name in columns)

    layout = table.layout
    options = {
        "partitionOverwriteMode": "dynamic",
        "compression": layout.compression or codec,
        **FILE_OPTIONS,
    }
    for column in layout.looked_up_by:
        options |= {
            f"parquet.bloom.filter.enabled#{column}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
    clauses = [
        f"OPTIONS ({', '.join(f'{quote_literal(name)} {quote_literal(value)}' for name, value in options.items())})"
    ]
    if table.partition_columns:
        clauses.append(f"PARTITIONED BY ({format_columns(table.partition_columns)})")
    if layout.distributed_by:
        sort_clause = (
            f"SORTED BY ({format_columns(layout.sorted_by)})"
            if layout.sorted_by
            else ""
        )
        clauses.append(
            f"CLUSTERED BY ({format_columns(layout.distributed_by)}) {sort_clause} INTO {layout.slices:d} BUCKETS"
        )
    return clauses


def _definition_file(version: int) -> str:
    return f"_table.{version}.json" if version else DEFINITION_FILE


def _validate_load_id(load_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", load_id, re.ASCII):
        raise ValueError(
            f"A load id takes letters, digits, '_', '.' and '-', not {load_id!r}"
        )
    return load_id


class Warehouse:
    """Manages the tables stored under `location`, which may be any Hadoop-compatible URI.

    Create a new instance to pick up writes from other sessions.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = StoragePath(spark, location)
        self.location = str(self._root)
        self.database = (
            "playmart_" + hashlib.sha256(self.location.encode()).hexdigest()[:16]
        )
        folders = self._root.children()
        self._unsynced: set[str] = set()
        self._sync_catalog(folders)
        self._mid_swap = {
            name.removesuffix(OLD_SUFFIX)
            for name in folders
            if name.endswith(OLD_SUFFIX)
        }
        self._mid_patch = {
            name.removesuffix(PATCH_SUFFIX)
            for name in folders
            if name.endswith(PATCH_SUFFIX)
        }

    @classmethod
    def scratch(cls, spark: SparkSession, *tables: Table) -> "Warehouse":
        """Create a warehouse in the shared scratch directory, with `tables` as empty tables."""
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"))
        warehouse.create(*tables)
        return warehouse

    def sql_name(self, table: Table) -> str:
        """Return the table's qualified Spark SQL name, first completing any interrupted swap or patch."""
        if table.name in self._mid_swap:
            self._finish_swap(table.name)
        if table.name in self._mid_patch:
            self._finish_patch(table.name)
        if table.name in self._unsynced:
            self._sync_partitions(table.name)
        return self._qualified(table.name)

    def exists(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.sql_name(table))

    def create(self, *tables: Table) -> None:
        """Create empty tables with their declared schemas, skipping any that already exist."""
        for table in tables:
            if not self.exists(table):
                self._declare(table)
                self._define(table)

    def drop(self, *tables: Table) -> None:
        """Drop tables and their data, ignoring any that do not exist."""
        for table in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(table)}")
            self._drop(table.name + NEXT_SUFFIX)
            self._drop(table.name + PATCH_SUFFIX)

    def definition(self, table: Table) -> Table:
        """Return the current stored definition, including any columns added since `table` was declared."""
        self.sql_name(table)
        return self._stored_definition(table.name) if self.exists(table) else table

    def add_columns(self, table: Table, columns: Mapping[str, str]) -> Table:
        """Append columns to the schema without rewriting data, and return the new definition.

        The new columns read as null from existing files. A column that already exists must have the same type.
        """
        current = self.definition(table)
        if conflicts := [
            name
            for name, dtype in columns.items()
            if current.stored_columns.get(name, dtype) != dtype
        ]:
            raise ValueError(
                f"{table.name} already has {', '.join(conflicts)} with another type"
            )
        extended = dataclasses.replace(current, columns={**current.columns, **columns})
        catalog_cols = self.spark.table(self.sql_name(table)).columns
        if missing := {
            name: dtype
            for name, dtype in extended.columns.items()
            if name not in catalog_cols
        }:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name(table)} ADD COLUMNS ({to_ddl(missing)})"
            )
        if extended != current:
            self._define(extended)
        return extended

    def _define(self, table: Table) -> None:
        """Atomically write the definition as a new versioned file, so a failure leaves the previous one in effect."""
        temp_path = self._root / f"_{table.name}.json"
        folder = self._root / table.name
        temp_path.write_text(json.dumps(dataclasses.asdict(table)))
        temp_path.rename(folder / _definition_file(len(self._definitions(table.name))))

    def _definitions(self, name: str) -> list[StoragePath]:
        files = (
            self._root / name / _definition_file(version)
            for version in itertools.count()
        )
        return list(itertools.takewhile(StoragePath.exists, files))

    def declared_key(self, table: Table) -> str | None:
        """Return the key recorded in the table properties at creation."""
        properties = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.sql_name(table)}"
        ).collect()
        return dict(properties).get(KEY_PROPERTY)

    def read(self, table: Table, *, bookkeeping: bool = False) -> DataFrame:
        """Read the table's current rows, or with `bookkeeping` the raw stored rows including metadata columns.

        By default a signed table's deltas are netted. Filters on the result still prune partitions and skip files.
        """
        self.spark.catalog.refreshTable(self.sql_name(table))
        df = self.spark.table(self.sql_name(table))
        if table.by_load:
            # Always true. Spark only computes a partitioned table's size when pruning, and otherwise assumes it is huge.
            df = df.filter(col(LOAD_ID).isNotNull())
        if bookkeeping:
            return df
        return (net_changes(table, df) if table.signed else df).select(*table.columns)

    def read_stream(
        self, table: Table, skip_revisions: Set[str] = frozenset()
    ) -> DataFrame:
        """Stream the rows of existing and future loads, with metadata columns and each load's `revision`.

        Rewritten rows are emitted again under a new revision. Files of the revisions in `skip_revisions` are not read.
        """
        revision = regexp_extract(
            "_metadata.file_name", WRITE_ID_PATTERN.pattern, 0
        ).alias(REVISION)
        df = self.spark.readStream.table(self.sql_name(table)).select("*", revision)
        return df.filter(~col(REVISION).isin(sorted(skip_revisions)))

    def read_days(self, table: Table, days: Set[int]) -> DataFrame:
        """Read the given days from a date-partitioned table, pruning all other partitions."""
        return self.read(table).filter(date_in_days(table.day, days))

    def read_loads(self, table: Table, load_ids: Set[str]) -> DataFrame:
        """Read the given loads with their metadata columns, pruning all other partitions."""
        return self.read(table, bookkeeping=True).filter(
            col(LOAD_ID).isin(sorted(load_ids))
        )

    def append(
        self,
        table: Table,
        df: DataFrame,
        load_id: str | None = None,
        counter: Observation | None = None,
        texts: DataFrame | None = None,
    ) -> None:
        """Append `df` as one load, visible only once fully written. `counter` receives the row count as `rows`.

        Reusing a load ID overwrites that load's earlier rows, so retries never create duplicates.
        A replayed batch that has since been compacted is already stored, and is skipped.

        `texts` is a cheap-to-read DataFrame with some of the table's string columns and similar values. Its frequent
        values are dictionary-encoded for the shuffle into a bucketed table. It never affects the rows written.
        """
        if not table.by_load:
            raise ValueError(
                f"{table.name} is not stored by load; replace it, or some of its days"
            )
        if load_id in self._merged_batches(table):
            return
        load_df = df.withColumn(
            LOAD_ID, lit(_validate_load_id(load_id or new_load_id()))
        )
        if load_id is None or load_id not in self.loads(table):
            self._insert(table, load_df, counter, texts)
            return
        # Dynamic partition overwrite alone would leave stale rows in partitions that receive no new rows.
        with stored(load_df) as materialized_df:
            if table.day or materialized_df.isEmpty():
                self.remove_loads(table, {load_id})
            self._insert(table, materialized_df, counter, texts)

    def append_loads(self, table: Table, df: DataFrame) -> None:
        """Append several new loads in one write. The `load_id` column assigns each row to its load."""
        self._insert(table, df)

    def partitions(self, table: Table) -> list[Partition]:
        """Return the spec of each stored partition."""
        self.sql_name(table)
        return list(map(_parse_partition_path, self._partition_folders(table.name)))

    def _partition_folders(self, name: str) -> list[str]:
        return [
            row[0]
            for row in self.spark.sql(
                f"SHOW PARTITIONS {self._qualified(name)}"
            ).collect()
        ]

    def revisions(self, table: Table) -> dict[str, str]:
        """Map each load to a revision ID that changes on every rewrite. The table must not be date-partitioned."""
        files = {
            load: (self._root / table.name / f"{LOAD_ID}={load}").any_child("part-")
            for load in self.loads(table)
        }
        return {
            load: WRITE_ID_PATTERN.search(name)[0]
            for load, name in sorted(files.items())
            if name
        }

    def compactions(self, table: Table) -> dict[str, set[str]]:
        """Map each compacted load's revision to its source revisions, omitting loads rewritten since compaction."""
        compacted_ids = [
            load for load in self.loads(table) if load.startswith(COMPACTED)
        ]
        folders = [
            self._root / table.name / f"{LOAD_ID}={load}" for load in compacted_ids
        ]
        lineage = {
            folder.any_child("part-"): (folder / ORIGINS_FILE).read_names()
            for folder in folders
        }
        return {
            WRITE_ID_PATTERN.search(name)[0]: sources
            for name, sources in lineage.items()
            if name and sources
        }

    def loads(self, table: Table) -> set[str]:
        """Return the IDs of the loads that have rows in the table."""
        return {partition[LOAD_ID] for partition in self.partitions(table)}

    def remove_loads(self, table: Table, load_ids: Set[str]) -> None:
        """Drop the partitions of the given loads, leaving other files untouched. Unknown load IDs are ignored."""
        self.drop_partitions(
            table,
            [spec for spec in self.partitions(table) if spec[LOAD_ID] in load_ids],
        )

    def drop_partitions(self, table: Table, partitions: list[Partition]) -> None:
        self.sql_name(table)
        self._drop_partitions(table.name, partitions)

    def _drop_partitions(self, name: str, partitions: list[Partition]) -> None:
        def format_partition_value(column: str, value: str) -> str:
            return f"`{column}` = {'NULL' if value == NULL_PARTITION else quote_literal(value)}"

        specs = (
            ", ".join(itertools.starmap(format_partition_value, partition.items()))
            for partition in partitions
        )
        if clauses := ", ".join(f"PARTITION ({spec})" for spec in specs):
            self.spark.sql(
                f"ALTER TABLE {self._qualified(name)} DROP IF EXISTS {clauses}"
            )

    def compact(
        self, table: Table, reduce: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact streaming micro-batches into one load of a few large files. No-op if there are no new batches.

        Named loads are excluded so that they can still be rolled back. Large compacted loads are also excluded, unless
        `reduce` is given, which must see all streamed rows. Each stream's latest batch ID is committed with the
        compaction, since a restart may replay it. Source revisions are recorded so that readers avoid reprocessing.
        """
        load_ids = self.loads(table)
        if not (batch_ids := set(filter(BATCH_ID_PATTERN.fullmatch, load_ids))):
            return
        compacted_ids = {load for load in load_ids if load.startswith(COMPACTED)}
        if compacted_ids and not reduce:
            row_counts = (
                self.read_loads(table, compacted_ids).groupBy(LOAD_ID).count().collect()
            )
            compacted_ids = {
                load for load, row_count in row_counts if row_count < SETTLED_ROWS
            }
        source_ids = batch_ids | compacted_ids
        merged_id = f"{COMPACTED}.{new_load_id()}"
        source_revisions = {
            revision
            for load, revision in self.revisions(table).items()
            if load in source_ids
        }
        df = self.read_loads(table, source_ids)
        merged_df = (reduce(df) if reduce else df).withColumn(LOAD_ID, lit(merged_id))
        rebalanced_df = merged_df.hint("rebalance", LOAD_ID)
        sorted_df = (
            rebalanced_df.sortWithinPartitions(LOAD_ID, table.dated_by)
            if table.dated_by
            else rebalanced_df
        )
        latest_ids = _latest_batch_ids(batch_ids | set(self._merged_batches(table)))
        self._patch(
            table,
            [{LOAD_ID: load} for load in source_ids],
            sorted_df,
            merged=latest_ids,
        )
        if (folder := self._root / table.name / f"{LOAD_ID}={merged_id}").exists():
            (folder / ORIGINS_FILE).write_names(source_revisions)

    def rewrite(
        self,
        table: Table,
        partitions: list[Partition],
        df: DataFrame,
        finishing: Sequence[str] = (),
    ) -> None:
        """Replace the given partitions with `df`, which may be derived from them. Rows keep their `load_id`.

        Other files are untouched. The rows are written to a staging table, followed by a commit plan. A failure before
        the plan is written leaves the table unchanged; after that, the commit is completed on the table's next use.
        The `finishing` loads are marked as finished if and only if the rewrite commits.
        """
        self._patch(table, partitions, df, finishing=list(finishing))

    def _patch(
        self,
        table: Table,
        partitions: list[Partition],
        df: DataFrame,
        **metadata: list[str],
    ) -> None:
        staging_table = dataclasses.replace(
            self.definition(table), name=table.name + PATCH_SUFFIX
        )
        # Staging tables left by an interrupted run may contain rows that must now be deleted.
        self._drop(table.name + NEXT_SUFFIX)
        self._drop(staging_table.name)
        self.create(staging_table)
        self._insert(dataclasses.replace(table, name=staging_table.name), df)
        staged_folders = self._partition_folders(staging_table.name)
        staged_specs = list(map(_parse_partition_path, staged_folders))
        plan = {
            "written": staged_folders,
            "emptied": [spec for spec in partitions if spec not in staged_specs],
            **metadata,
        }
        temp_path = self._root / staging_table.name / f"{PLAN_FILE}.draft"
        temp_path.write_text(json.dumps(plan))
        self._mid_patch.add(table.name)
        temp_path.rename(self._root / staging_table.name / PLAN_FILE)
        self._finish_patch(table.name)

    def _finish_patch(self, name: str) -> None:
        """Apply a patch's commit plan, if one exists. Every step is idempotent."""
        table_path = self._root / name
        staging_path = self._root / (name + PATCH_SUFFIX)
        if (staging_path / PLAN_FILE).exists():
            plan = json.loads((staging_path / PLAN_FILE).read_text())
            pending_folders = [
                folder for folder in plan["written"] if (staging_path / folder).exists()
            ]
            self._sync_partitions(name)
            self._drop_partitions(
                name, [*plan["emptied"], *map(_parse_partition_path, pending_folders)]
            )
            for folder in pending_folders:
                (staging_path / folder).rename(table_path / folder)
            self._sync_partitions(name)
            for load_id in plan.get("finishing", ()):
                self.mark_finished(self._stored_definition(name), load_id)
            if "merged" in plan:
                (table_path / MERGED_FILE).write_text(json.dumps(plan["merged"]))
            self._drop(name + PATCH_SUFFIX)
        self._mid_patch.discard(name)

    def replace(
        self, table: Table, df: DataFrame, layout: Layout | None = None
    ) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself, optionally changing its `layout`.

        The rows are written to a staging table that is then swapped in by renaming. A failed write preserves the
        old contents; a swap interrupted between the renames is completed on the table's next use.
        """
        self.create(table)
        current = self.definition(table)
        staging_table = dataclasses.replace(
            current, name=table.name + NEXT_SUFFIX, layout=layout or current.layout
        )
        self._drop(staging_table.name)
        self.create(staging_table)
        load_df = (
            df if LOAD_ID in df.columns else df.withColumn(LOAD_ID, lit(new_load_id()))
        )
        self._insert(dataclasses.replace(table, name=staging_table.name), load_df)
        for load_id in (self._root / table.name / FINISHED_FOLDER).children():
            self.mark_finished(staging_table, load_id)
        if merged_batches := self._merged_batches(table):
            (self._root / staging_table.name / MERGED_FILE).write_text(
                json.dumps(merged_batches)
            )
        self._mid_swap.add(table.name)
        self._rename(table.name, table.name + OLD_SUFFIX)
        self._finish_swap(table.name)

    def _merged_batches(self, table: Table) -> list[str]:
        self.sql_name(table)
        path = self._root / table.name / MERGED_FILE
        return json.loads(path.read_text()) if path.exists() else []

    def replace_days(
        self, table: Table, df: DataFrame, clearing: Set[int] = frozenset()
    ) -> None:
        """Overwrite the date partitions present in `df`, and drop those in `clearing` that are absent from it.

        All other partitions are left untouched.
        """
        if table.partition_columns != [table.day]:
            raise ValueError(f"{table.name} is not split by day alone")
        if not clearing:
            self._insert(table, df)
            return
        with cached(df):
            written_days = collect_epoch_days(df, table.day)
            self._insert(table, df)
        stale = (
            self.read_days(table, clearing - written_days)
            .select(col(table.day).cast("string"))
            .distinct()
            .collect()
        )
        self.drop_partitions(table, [row.asDict() for row in stale])

    def mark_finished(self, table: Table, load_id: str) -> None:
        """Write a completion marker for a load of this table. The marker persists until the table is dropped."""
        (
            self._root / table.name / FINISHED_FOLDER / _validate_load_id(load_id)
        ).write_text("")

    def is_finished(self, table: Table, load_id: str) -> bool:
        return (
            self.exists(table)
            and (
                self._root / table.name / FINISHED_FOLDER / _validate_load_id(load_id)
            ).exists()
        )

    def finished_loads(self, table: Table) -> list[str]:
        return (
            (self._root / table.name / FINISHED_FOLDER).children()
            if self.exists(table)
            else []
        )

    def note_pending(self, table: Table, load_ids: Set[str]) -> None:
        """Record which of the table's loads have not yet been propagated to downstream tables."""
        (self._root / PENDING_FOLDER / table.name).write_names(load_ids)

    def pending_loads(self, table: Table) -> set[str]:
        """Return the loads last recorded as pending, or all loads if the record is missing or incomplete."""
        pending_ids = (self._root / PENDING_FOLDER / table.name).read_names()
        return self.loads(table) if pending_ids is None else pending_ids

    def journal(self, topic: str) -> Journal:
        """Return the journal for `topic`, which is stored alongside the tables and survives resets."""
        return Journal(
            self.spark, self._root / JOURNALS_FOLDER / _validate_load_id(topic)
        )

    @property
    def generation(self) -> int:
        """The number of times the warehouse has been reset. Checkpoints from other generations are invalid."""
        return len((self._root / GENERATIONS_FOLDER).children())

    def start_generation(self) -> None:
        (self._root / GENERATIONS_FOLDER / new_load_id()).write_text("")

    def _sync_catalog(self, folders: list[str]) -> None:
        """Sync the catalog with storage, since Spark's default catalog does not see changes from other sessions.

        Listing partitions is expensive, so each table's partitions are synced lazily on first use.
        """
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {quote_literal(self.location)}"
        )
        catalog_rows = self.spark.sql(f"SHOW TABLES IN `{self.database}`").collect()
        registered_names = {
            row.tableName for row in catalog_rows if not row.isTemporary
        }
        for stale_name in registered_names.difference(folders):
            self._drop(stale_name)
        for name in folders:
            if (self._root / name / DEFINITION_FILE).exists():
                if name not in registered_names:
                    self._adopt(self._stored_definition(name))
                self._unsynced.add(name)

    def _stored_definition(self, name: str) -> Table:
        fields = json.loads(self._definitions(name)[-1].read_text())
        return Table(
            **{**fields, "name": name, "layout": Layout(**fields.get("layout", {}))}
        )

    def _adopt(self, table: Table) -> None:
        """Register an existing table. Managed tables need an empty directory, so create it elsewhere and repoint it."""
        set_location_sql = f"ALTER DATABASE `{self.database}` SET LOCATION "
        self.spark.sql(
            set_location_sql + quote_literal(new_scratch_path(self.spark, "catalog"))
        )
        try:
            self._declare(table)
        finally:
            self.spark.sql(set_location_sql + quote_literal(self.location))
        self.spark.sql(
            f"ALTER TABLE {self._qualified(table.name)} SET LOCATION {quote_literal(self._root / table.name)}"
        )

    def _sync_partitions(self, name: str) -> None:
        self._unsynced.discard(name)
        if self._stored_definition(name).partition_columns:
            self.spark.sql(f"REPAIR TABLE {self._qualified(name)} SYNC PARTITIONS")

    def _declare(self, table: Table) -> None:
        clauses = [
            f"CREATE TABLE {self._qualified(table.name)} ({to_ddl(table.stored_columns)}) USING parquet",
            *_storage_clauses(table, self.spark.conf.get(CODEC_SETTING, DEFAULT_CODEC)),
        ]
        if table.key:
            clauses.append(
                f"TBLPROPERTIES ('{KEY_PROPERTY}' = {quote_literal(table.key)})"
            )
        self.spark.sql(" ".join(clauses))

    def _insert(
        self,
        table: Table,
        df: DataFrame,
        counter: Observation | None = None,
        texts: DataFrame | None = None,
    ) -> None:
        """Insert `df`, resolving columns by name and overwriting the partitions it writes to.

        Columns added to the stored table after `table` was declared default to null if `df` lacks them.
        """
        if table.traced:
            defaults = {
                SOURCE_FILE: lit(None),
                STAGED_ON: lit(datetime.now(UTC).date()),
            }
            df = df.withColumns(
                {
                    name: value
                    for name, value in defaults.items()
                    if name not in df.columns
                }
            )
        if table.dated_by:
            df = df.withColumn(STARTED_ON, to_date(table.dated_by))
        input_cols = {*table.stored_columns, *df.columns}
        catalog_cols = self.spark.table(self.sql_name(table)).columns
        df = df.select(
            *(name if name in input_cols else lit(None) for name in catalog_cols)
        )
        layout = self._stored_definition(table.name).layout
        shuffle_keys = [table.day] if table.day else []
        if layout.distributed_by:
            df = df.withColumn(
                "_slice", pmod(F.hash(*layout.distributed_by), lit(layout.slices))
            )
            shuffle_keys.append("_slice")
        if table.day and layout.sorted_by and not layout.distributed_by:
            # Give each file of a large date partition a disjoint key range, so that lookups can skip the others.
            df = df.repartitionByRange(table.day, *layout.sorted_by)
        elif layout.distributed_by and texts is not None:
            codebook = Codebook.of(texts, texts.columns)
            encoded_df = codebook.shorten(df, texts.columns).hint(
                "rebalance", *shuffle_keys
            )
            df = codebook.restore(encoded_df, texts.columns).drop("_slice")
        elif shuffle_keys:
            # Rebalance to write few files per day or bucket, while still splitting any that is too large for one task.
            df = df.hint("rebalance", *shuffle_keys).drop("_slice")
        if counter:
            # Observe after the last shuffle, where Spark counts each task only once even if it is retried.
            df = df.observe(counter, count("*").alias("rows"))
        if layout.sorted_by and not layout.distributed_by:
            df = df.sortWithinPartitions(*table.partition_columns, *layout.sorted_by)
        df.write.insertInto(
            self.sql_name(table), overwrite=bool(table.partition_columns)
        )

    def _finish_swap(self, name: str) -> None:
        """Swap in the staging table and drop the old table.

        A rename in Spark's default catalog can leave partitions pointing at the previous location. Unless they are
        synced first, dropping the old table would delete the new table's partitions of the same name.
        """
        if self._exists(name + OLD_SUFFIX):
            if not self._exists(name):
                self._sync_partitions(name + OLD_SUFFIX)
                self._rename(name + NEXT_SUFFIX, name)
            self._sync_partitions(name)
            self._sync_partitions(name + OLD_SUFFIX)
            self._drop(name + OLD_SUFFIX)
        self._mid_swap.discard(name)

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def _exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._qualified(name)} RENAME TO {self._qualified(new_name)}"
        )

    def _drop(self, name: str) -> None:
        self._unsynced.discard(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")
