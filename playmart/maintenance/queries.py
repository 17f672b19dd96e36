"""Entry points that run the maintenance jobs on a snapshot directory.

Jobs that modify tables run against a copy in a scratch warehouse, which previews their effect on the real tables.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    regexp_extract,
    substring,
    substring_index,
)

from playmart.functions.numbers import total
from playmart.functions.times import date_in_days
from playmart.maintenance import (
    archive,
    cleanup,
    dimensions,
    export,
    facts,
    layouts,
    ledger,
    listener_data,
    loads,
    report_totals,
)
from playmart.operators.frames import create_literal_df, union_all
from playmart.operators.numbering import with_row_number_per_key
from playmart.plans import staging, star, upkeep
from playmart.schemas import (
    LOAD_ID,
    QUARANTINE,
    SONGPLAYS,
    SOURCE_FILE,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    USERS,
    WAREHOUSE_TABLES,
    Table,
)
from playmart.session import materialize, new_scratch_path
from playmart.sources.manifest import (
    LOG_KEYS,
    FieldPath,
    paths_from_keys,
    paths_from_column_names,
)
from playmart.sources.snapshot import Snapshot
from playmart.sources.warehouse import Warehouse, new_load_id


def _create_populated_warehouse(
    spark: SparkSession, *contents: tuple[Table, DataFrame]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, *(table for table, _ in contents))
    for table, df in contents:
        warehouse.append(table, df)
    return warehouse


def merge_new_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge missing facts into the stored facts and return the result, with inserted rows flagged as new."""
    data = Snapshot(spark, data_dir)
    load_id = new_load_id()
    warehouse = _create_populated_warehouse(spark, (SONGPLAYS, data.stored_songplays))
    facts.merge_new_facts(warehouse, data.app_log, data.song_catalog, load_id)
    merged = warehouse.read(SONGPLAYS, bookkeeping=True)
    return merged.select(*SONGPLAYS.columns, (col(LOAD_ID) == load_id).alias("is_new"))


def dedupe_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts without the duplicates that a repeated load inserted under new ids."""
    warehouse = _create_populated_warehouse(
        spark, (SONGPLAYS, Snapshot(spark, data_dir).stored_songplays)
    )
    facts.deduplicate_facts(warehouse)
    return warehouse.read(SONGPLAYS)


def backfill_late_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that daily loads miss because the song arrived in the catalog after the play."""
    data = Snapshot(spark, data_dir)
    return facts.find_late_catalog_facts(data.app_log, data.song_catalog)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored users from each listener's latest play and return every row with its change type."""
    data = Snapshot(spark, data_dir)
    return dimensions.upsert_users(
        _create_populated_warehouse(spark, (USERS, data.stored_users)), data.app_log
    )


def infer_missing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored users plus a placeholder row for each listener who appears only in the facts."""
    data = Snapshot(spark, data_dir)
    load_id = new_load_id()
    warehouse = _create_populated_warehouse(
        spark, (SONGPLAYS, data.stored_songplays), (USERS, data.stored_users)
    )
    dimensions.infer_missing_users(warehouse, load_id)
    users = warehouse.read(USERS, bookkeeping=True)
    return users.select(*USERS.columns, (col(LOAD_ID) == load_id).alias("is_inferred"))


def upsert_songs(
    spark: SparkSession, data_dir: str, since: date = date(2024, 11, 1)
) -> DataFrame:
    """Upsert catalog deliveries from `since` onward over earlier ones and return each song with its change type."""
    catalog = Snapshot(spark, data_dir).song_catalog
    warehouse = Warehouse.scratch(spark)
    is_recent = col("delivered_on") >= since
    dimensions.upsert_songs(warehouse, catalog.filter(~is_recent))
    return dimensions.upsert_songs(warehouse, catalog.filter(is_recent))


def dim_artists_one_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an artist dimension with exactly one row per id."""
    return dimensions.deduplicate_artists(Snapshot(spark, data_dir).song_catalog)


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's subscription levels with their validity periods."""
    return dimensions.build_level_history(Snapshot(spark, data_dir).app_log)


def dedupe_app_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the log without redelivered duplicates and return it."""
    warehouse = Warehouse.scratch(spark)
    cleanup.write_clean_log(warehouse, Snapshot(spark, data_dir).app_log)
    return warehouse.read(cleanup.CLEAN_LOG)


def purge_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge listeners with closed accounts and report the effect on the log, fact and user tables."""
    data = Snapshot(spark, data_dir)
    log = Table("app_log", {**STAGING_EVENTS.columns, "log_date": "date"})
    songplays = replace(SONGPLAYS, name="stored_songplays")
    users = replace(USERS, name="stored_users")
    warehouse = _create_populated_warehouse(
        spark,
        (log, data.app_log),
        (songplays, data.stored_songplays),
        (users, data.stored_users),
    )
    return cleanup.purge_closed_accounts(warehouse, log, [songplays, users])


def refresh_daily_plays(
    spark: SparkSession, data_dir: str, since: date = date(2025, 1, 1)
) -> DataFrame:
    """Count plays and listeners per day and artist, flagging the days refreshed by deliveries from `since` onward."""
    events = Snapshot(spark, data_dir).app_log
    warehouse = Warehouse.scratch(spark)
    is_recent = col("log_date") >= since
    ledger.refresh_daily_plays(warehouse, events.filter(~is_recent))
    refreshed_days = ledger.refresh_daily_plays(warehouse, events.filter(is_recent))
    return warehouse.read(ledger.DAILY_PLAYS).withColumn(
        "refreshed", date_in_days("play_date", refreshed_days)
    )


def export_plays_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored facts as one denormalized table, partitioned by day."""
    data = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    export.export_plays(
        warehouse, data.stored_songplays, data.stored_users, data.song_catalog
    )
    return warehouse.read(export.PLAYS_WIDE)


def undo_load(
    spark: SparkSession, data_dir: str, early_logs: str = "log_data/2025/01/"
) -> DataFrame:
    """Count rows per load and table before and after rolling back 'b', a full load between two partial loads."""
    data = Snapshot(spark, data_dir)
    tables = (*WAREHOUSE_TABLES, QUARANTINE)
    warehouse = Warehouse.scratch(spark, *tables)
    is_early = col("path").startswith(early_logs)
    filters_by_load = {
        "a": (is_early, True),
        "b": (True, True),
        "c": (~is_early, False),
    }
    for name, filters in filters_by_load.items():
        for (table, records, paths), condition in zip(
            staging.get_raw_inputs(data), filters, strict=True
        ):
            staging.load_records(
                warehouse, table, records.filter(lit(condition)), paths, name
            )
        star.append_star(warehouse, *map(warehouse.read, STAGING_TABLES), name)

    def count_rows_per_load(count_col: str) -> DataFrame:
        load_name = substring_index(LOAD_ID, "-", 1).alias("load_name")
        rows = union_all(
            warehouse.read(t, bookkeeping=True).select(
                load_name, lit(t.name).alias("table_name")
            )
            for t in tables
        )
        return materialize(
            rows.groupBy("load_name", "table_name").agg(count("*").alias(count_col))
        )

    counts_before = count_rows_per_load("rows_before")
    loads.undo_load(warehouse, "b")
    key_schema = {"load_name": "string", "table_name": "string"}
    all_keys = create_literal_df(
        spark,
        key_schema,
        [(name, table.name) for name in filters_by_load for table in tables],
    )
    return (
        all_keys.join(counts_before, list(key_schema), "left")
        .join(count_rows_per_load("rows_after"), list(key_schema), "left")
        .fillna(0)
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per raw file that a load stages and that quarantine replays recover.

    The first replay uses wider columns, and the second also corrects the location path.
    """
    warehouse = Warehouse.scratch(spark, *STAGING_TABLES)
    for table, records, paths in staging.get_raw_inputs(Snapshot(spark, data_dir)):
        staging.load_records(warehouse, table, records, paths, "raw")
    widened_events = loads.with_column_widths(
        STAGING_EVENTS, gender=16, method=16, artist=1024
    )
    widened_songs = loads.with_column_widths(
        STAGING_SONGS, song_id=32, artist_name=1024
    )
    nested_paths = [
        FieldPath(key, "$['town']") if key == "location" else FieldPath(key)
        for key in LOG_KEYS
    ]
    replay_ids = []
    for paths in (paths_from_keys(LOG_KEYS), nested_paths, nested_paths):
        replay_ids.append(
            [
                loads.replay_quarantine(warehouse, widened_events, paths),
                loads.replay_quarantine(
                    warehouse, widened_songs, paths_from_column_names(widened_songs)
                ),
            ]
        )

    def read_staged_sizes(table: Table) -> DataFrame:
        byte_lengths = (
            coalesce(octet_length(name), lit(0))
            for name in table.columns
            if table.width(name)
        )
        source_cols = [
            lit(table.name).alias("table_name"),
            col(SOURCE_FILE).alias("path"),
        ]
        return warehouse.read(table, bookkeeping=True).select(
            *source_cols, LOAD_ID, sum(byte_lengths).alias("bytes")
        )

    quarantined = warehouse.read(QUARANTINE).select("table_name", "path")
    replay_id = substring_index(LOAD_ID, loads.REPLAY_SOURCE_SEPARATOR, 1)
    records = union_all(map(read_staged_sizes, STAGING_TABLES)).unionByName(
        quarantined, allowMissingColumns=True
    )
    return records.groupBy("table_name", "path").agg(
        count_if(col(LOAD_ID) == "raw").alias("loaded"),
        *(
            count_if(replay_id.isin(replay_ids[attempt - 1])).alias(
                f"replayed_{attempt}"
            )
            for attempt in (1, 2)
        ),
        count(LOAD_ID).alias("staged"),
        count_if(col(LOAD_ID).isNull()).alias("quarantined"),
        total("bytes").alias("text_bytes"),
    )


def migrate_staging_schema(
    spark: SparkSession, data_dir: str, since: str = "log_data/2025/02/2025-02-07"
) -> DataFrame:
    """Stage the log, evolving the schema to add the app build and device kind for files from `since` onward."""
    records = Snapshot(spark, data_dir).log_records
    warehouse = Warehouse.scratch(spark, STAGING_EVENTS)
    staging.load_records(
        warehouse,
        STAGING_EVENTS,
        records.filter(col("path") < since),
        paths_from_keys(LOG_KEYS),
    )
    table = warehouse.add_columns(
        STAGING_EVENTS, {"appbuild": "int", "device_kind": "string"}
    )
    paths = [
        *paths_from_keys(LOG_KEYS),
        FieldPath("appBuild"),
        FieldPath("device", "$['kind']"),
    ]
    staging.load_records(warehouse, table, records.filter(col("path") >= since), paths)
    return warehouse.read(table)


def distribute_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven tables in their standard layouts and return the row count and slice per distribution key."""
    data = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for table in WAREHOUSE_TABLES:
        layouts.set_layout(
            warehouse, table, layouts.get_standard_layout(table, compression="zstd")
        )
    warehouse.append(
        STAGING_EVENTS, data.app_log, texts=data.app_log.select(*star.CLIENT_COLUMNS)
    )
    warehouse.append(STAGING_SONGS, data.song_catalog)
    star.append_star(warehouse, *map(warehouse.read, STAGING_TABLES))

    def describe_distribution(table: Table, key: tuple[str, ...]) -> DataFrame:
        key_exprs = [
            f"string({name}) AS key_{index}"
            for index, name in enumerate([*key, "NULL"][:2], 1)
        ]
        distribution = layouts.get_key_distribution(warehouse, table)
        return distribution.selectExpr(
            f"'{table.name}' AS table_name", *key_exprs, "row_count", "slice"
        )

    return union_all(
        describe_distribution(table, key)
        for table, key in layouts.DISTRIBUTION_KEYS.items()
        if key
    )


def cluster_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored facts by listener and day and return each row with its file number."""
    warehouse = _create_populated_warehouse(
        spark, (SONGPLAYS, Snapshot(spark, data_dir).stored_songplays)
    )
    layouts.cluster_table(warehouse, SONGPLAYS, ["user_id", "start_time"])
    file_no = regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).cast("bigint")
    return warehouse.read(SONGPLAYS, bookkeeping=True).select(
        *SONGPLAYS.columns, file_no.alias("file_no")
    )


def archive_old_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live, archived and moved requests and facts per month after each of two archive runs and a restore.

    Late-arriving rows are appended between the two archive runs.
    """
    data = Snapshot(spark, data_dir)
    is_early = col("log_date") < date(2024, 12, 15)
    warehouse = _create_populated_warehouse(
        spark,
        (STAGING_EVENTS, data.app_log.filter(is_early)),
        (SONGPLAYS, data.stored_songplays),
    )
    archive_path = new_scratch_path(spark, "archive")
    counts = []

    def read_archive(table: Table) -> DataFrame:
        return archive.open_archive(warehouse, archive_path).read(
            archive.archived(table), bookkeeping=True
        )

    def record_counts(step_no: int, table: Table, **dfs_by_status: DataFrame) -> None:
        month = substring(archive.get_row_month(table).cast("string"), 1, 7).alias(
            "month"
        )
        rows = union_all(
            df.select(month, lit(status).alias("place"))
            for status, df in dfs_by_status.items()
        )
        label_cols = {"step_no": lit(step_no), "table_name": lit(table.name)}
        counts.append(
            materialize(rows.groupBy("month", "place").count().withColumns(label_cols))
        )

    def run_archive_step(step_no: int, *cutoffs: date) -> None:
        for table, cutoff in zip(archive.ARCHIVED_TABLES, cutoffs, strict=True):
            is_moved = col(LOAD_ID) == archive.archive_rows(
                warehouse, archive_path, table, cutoff
            )
            archived = read_archive(table)
            record_counts(
                step_no,
                table,
                live=warehouse.read(table),
                archived=archived,
                moved=archived.filter(is_moved),
            )

    run_archive_step(1, date(2024, 12, 15), date(2024, 10, 22))
    warehouse.append(STAGING_EVENTS, data.app_log.filter(~is_early))
    run_archive_step(2, date(2025, 1, 10), date(2024, 10, 29))
    december = date(2024, 12, 1)
    record_counts(
        3,
        STAGING_EVENTS,
        moved=read_archive(STAGING_EVENTS).filter(col("month") == december),
    )
    archive.restore_month(warehouse, archive_path, STAGING_EVENTS, december)
    for table in archive.ARCHIVED_TABLES:
        record_counts(
            3, table, live=warehouse.read(table), archived=read_archive(table)
        )
    agg_exprs = (
        total("count", col("place") == status).alias(f"rows_{status}")
        for status in ("live", "archived", "moved")
    )
    return union_all(counts).groupBy("step_no", "table_name", "month").agg(*agg_exprs)


def export_listener_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each listener's log, fact and user dimension records as JSON documents of 1,000 rows."""
    data = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    tables = {
        "app_log": data.app_log,
        "stored_songplays": data.stored_songplays,
        "stored_users": data.stored_users,
    }
    listener_data.export_listeners(warehouse, tables)
    return warehouse.read(listener_data.LISTENER_DOCUMENTS)
