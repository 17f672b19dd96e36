"""Read and write snapshots: directories of Parquet exports used as input to the named queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playmart.schemas import (
    SONGPLAYS,
    STAGED_ON,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
    to_ddl,
)
from playmart.sources.warehouse import Warehouse


def as_app_log(staged_events_df: DataFrame) -> DataFrame:
    """Convert `staging_events` rows with audit columns to the app log schema, using the staging date as `log_date`."""
    return staged_events_df.select(
        *STAGING_EVENTS.columns, col(STAGED_ON).alias("log_date")
    )


def as_song_catalog(staged_songs_df: DataFrame) -> DataFrame:
    """Convert `staging_songs` rows with audit columns to the catalog schema, using the staging date as `delivered_on`."""
    return staged_songs_df.select(
        *STAGING_SONGS.columns, col(STAGED_ON).alias("delivered_on")
    )


def write_snapshot(warehouse: Warehouse, folder: str) -> None:
    """Export the warehouse's staging tables, facts and users to a new snapshot directory."""
    tables = {
        "app_log": as_app_log(warehouse.read(STAGING_EVENTS, bookkeeping=True)),
        "song_catalog": as_song_catalog(
            warehouse.read(STAGING_SONGS, bookkeeping=True)
        ),
        "stored_songplays": warehouse.read(SONGPLAYS),
        "stored_users": warehouse.read(USERS),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")


class Snapshot:
    """Read `<folder>/<table>.parquet` with explicit schemas. Each table is a single file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def app_log(self) -> DataFrame:
        """Staged request events with their delivery date."""
        return self._read("app_log", {**STAGING_EVENTS.columns, "log_date": "date"})

    @property
    def song_catalog(self) -> DataFrame:
        """Staged catalog records with their delivery date."""
        return self._read(
            "song_catalog", {**STAGING_SONGS.columns, "delivered_on": "date"}
        )

    @property
    def stored_songplays(self) -> DataFrame:
        """The fact table as written by previous loads."""
        return self._read("stored_songplays", SONGPLAYS.columns)

    @property
    def stored_users(self) -> DataFrame:
        """The user dimension as written by previous loads."""
        return self._read("stored_users", USERS.columns)

    @property
    def log_records(self) -> DataFrame:
        """Raw log lines pending ingestion, as (path, line_no, record)."""
        lines_df = self._read_raw(
            "log_lines", {"path": "string", "line_no": "bigint", "line": "string"}
        )
        return lines_df.withColumnRenamed("line", "record")

    @property
    def song_records(self) -> DataFrame:
        """Raw catalog files pending ingestion, as (path, line_no, record)."""
        files_df = self._read_raw("song_files", {"path": "string", "body": "string"})
        return files_df.select(
            "path", lit(1).cast("bigint").alias("line_no"), col("body").alias("record")
        )

    def _read_raw(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        """Read raw records, repartitioning if there are fewer files than cores: parsing costs far more than a shuffle."""
        df = self._read(name, columns)
        parallelism = self.spark.sparkContext.defaultParallelism
        return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df

    def _read(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(
            f"{self.folder}/{name}.parquet"
        )
