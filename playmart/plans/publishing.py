"""Publish the five star tables atomically, so that readers never see a partial load.

A version consists of one load in each of five backing tables, and is never modified by later loads. The tables are
committed one at a time, invisibly to readers, and a single journal entry then makes the version current. Readers open
a version as a database of five views, which stay pinned to it regardless of later writes or publications.
"""

import dataclasses
import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.sql import quote_literal
from playmart.plans import star
from playmart.schemas import LOAD_ID, STAGING_TABLES, STAR_TABLES, Table
from playmart.session import new_scratch_path
from playmart.sources.warehouse import Warehouse

JOURNAL_TOPIC = "publications"
VERSION_TABLES = {
    table: dataclasses.replace(table, name=f"{table.name}_versions")
    for table in STAR_TABLES
}


@dataclasses.dataclass(frozen=True)
class PublishedStar:
    """A published version of the star schema. In SQL, `USE` its `database` and query the tables by their usual names."""

    spark: SparkSession
    version: int
    database: str

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(f"`{self.database}`.`{table.name}`")


def publish_star(
    warehouse: Warehouse,
    version: int | None = None,
    after_commit: Callable[[Table], None] = lambda table: None,
) -> int:
    """Build the star schema from staging and publish it as `version` (default: the next one). Returns the version.

    A retry after an interruption skips the completed tables, unless staging has changed since: then all five are
    rewritten to keep them consistent. Publishing an already published version is a no-op.
    """
    journal = warehouse.journal(JOURNAL_TOPIC)
    published, readable = (
        journal.last().get(name, []) for name in ("published", "readable")
    )
    latest = max(published, default=0)
    version = latest + 1 if version is None else version
    if version in published:
        return version
    if version <= latest:
        raise ValueError(f"A new version must be above {latest}")
    warehouse.create(*STAGING_TABLES, *VERSION_TABLES.values())
    load_id = _get_version_load_id(version)
    staging_revisions = [warehouse.revisions(table) for table in STAGING_TABLES]

    def get_completion_marker(version_table: Table) -> str:
        """Return a marker that hashes the table's current revision of this version with the staging revisions."""
        state = json.dumps(
            [staging_revisions, warehouse.revisions(version_table).get(load_id)]
        )
        return f"{load_id}.{hashlib.sha256(state.encode()).hexdigest()}"

    for table, version_table in VERSION_TABLES.items():
        if not warehouse.is_finished(
            version_table, get_completion_marker(version_table)
        ):
            events, catalog = map(warehouse.read, STAGING_TABLES)
            with star.scale_shuffle_partitions(table, events):
                warehouse.append(
                    version_table, star.derive_table(table, events, catalog), load_id
                )
            warehouse.mark_finished(version_table, get_completion_marker(version_table))
            after_commit(table)
    journal.add(published=[*published, version], readable=[*readable, version])
    _drop_unreadable_versions(warehouse)
    return version


def list_readable_versions(warehouse: Warehouse) -> list[int]:
    """Return the published versions that have not been released. The last one is the current version."""
    return warehouse.journal(JOURNAL_TOPIC).last().get("readable", [])


def open_star(warehouse: Warehouse, version: int | None = None) -> PublishedStar:
    """Open the current version, or an earlier one that has not been released."""
    readable = list_readable_versions(warehouse)
    version = max(readable, default=None) if version is None else version
    if version not in readable:
        raise LookupError(
            f"No such version is published; the readable ones are {readable}"
        )
    # Reopen after reading the journal, so the catalog sees the whole version even if another session wrote it.
    spark = warehouse.spark
    refreshed_warehouse = Warehouse(warehouse.spark, warehouse.location)
    database = _get_version_database(warehouse, version)
    if not spark.catalog.databaseExists(database):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {quote_literal(new_scratch_path(spark, 'views'))}"
        )
    for table, version_table in VERSION_TABLES.items():
        columns = ", ".join(f"`{name}`" for name in table.columns)
        query = f"SELECT {columns} FROM {refreshed_warehouse.sql_name(version_table)} WHERE {LOAD_ID} = {quote_literal(_get_version_load_id(version))}"
        spark.sql(f"CREATE VIEW IF NOT EXISTS `{database}`.`{table.name}` AS {query}")
    return PublishedStar(spark, version, database)


def release_version(warehouse: Warehouse, version: int) -> None:
    """Delete the data of a superseded version. Idempotent; call it once the version's readers have finished."""
    journal = warehouse.journal(JOURNAL_TOPIC)
    readable = list_readable_versions(warehouse)
    if readable[-1:] == [version]:
        raise ValueError(f"Version {version} is the current one")
    if version in readable:
        journal.add(
            published=journal.last()["published"],
            readable=[v for v in readable if v != version],
        )
    warehouse.spark.sql(
        f"DROP DATABASE IF EXISTS `{_get_version_database(warehouse, version)}` CASCADE"
    )
    _drop_unreadable_versions(warehouse)


def _drop_unreadable_versions(warehouse: Warehouse) -> None:
    """Delete the data of released versions and of versions that were abandoned before publication."""
    readable_load_ids = set(
        map(_get_version_load_id, list_readable_versions(warehouse))
    )
    for version_table in filter(warehouse.exists, VERSION_TABLES.values()):
        warehouse.remove_loads(
            version_table, warehouse.loads(version_table) - readable_load_ids
        )


def _get_version_load_id(version: int) -> str:
    return f"v{version:d}"


def _get_version_database(warehouse: Warehouse, version: int) -> str:
    return f"{warehouse.database}_{_get_version_load_id(version)}"
