"""Command-line interface. Run `python -m playmart COMMAND ...`, or pass the same arguments to spark-submit."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from playmart.analytics import queries as analytics_queries
from playmart.functions.times import is_valid_epoch_millis
from playmart.learning import queries as learning_queries
from playmart.maintenance import (
    archive,
    cleanup,
    dimensions,
    export,
    facts,
    layouts,
    listener_data,
    report_totals,
)
from playmart.maintenance import loads as corrections
from playmart.maintenance import queries as maintenance_queries
from playmart.matching import queries as matching_queries
from playmart.operators.frames import union_all
from playmart.plans import (
    etl,
    history,
    incremental,
    publishing,
    reports,
    staging,
    star,
    steps,
)
from playmart.plans import queries as plans_queries
from playmart.quality import builds, discovery, keys, raw
from playmart.quality import queries as quality_queries
from playmart.schemas import (
    ARTISTS,
    LOAD_ID,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    USERS,
    WAREHOUSE_TABLES,
    Layout,
    Table,
)
from playmart.session import build_session
from playmart.sources import files, snapshot
from playmart.sources import queries as sources_queries
from playmart.sources.manifest import paths_from_column_names, read_manifest
from playmart.sources.warehouse import Warehouse, new_load_id
from playmart.streaming import loads, runner, timelines, windows
from playmart.streaming.feeds import FileFeed
from playmart.streaming.purge import purge_derived_tables

MAX_DISPLAY_ROWS = 40
TABLES = {table.name: table for table in WAREHOUSE_TABLES}

QUERY_MODULES = (
    plans_queries,
    steps,
    sources_queries,
    quality_queries,
    maintenance_queries,
    matching_queries,
    analytics_queries,
    learning_queries,
)

EVENT_JOBS: dict[str, runner.BatchJob] = {
    "users": loads.upsert_current_users,
    "hourly": windows.count_hourly_plays,
    "trending": windows.rank_trending_artists,
    "sessions": timelines.cut_listening_sessions,
    "upgrades": timelines.match_advert_upgrades,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions by name. Each takes a SparkSession and a snapshot directory."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_staging_inputs(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    events, songs = (
        warehouse.read(table, bookkeeping=True) for table in STAGING_TABLES
    )
    return snapshot.as_app_log(events), snapshot.as_song_catalog(songs)


def _build_raw_inputs(
    warehouse: Warehouse, args: argparse.Namespace, read_logs=files.read_lines
) -> list[raw.RawInput]:
    spark = warehouse.spark
    events_table = warehouse.definition(STAGING_EVENTS)
    json_paths = read_manifest(spark, args.manifest, events_table)
    return [
        raw.RawInput(events_table, read_logs(spark, args.logs), json_paths),
        raw.RawInput(
            STAGING_SONGS,
            files.read_whole_files(spark, args.songs),
            paths_from_column_names(STAGING_SONGS),
        ),
    ]


def reset(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Drop the seven warehouse tables, including their data, and recreate them empty."""
    etl.reset_warehouse(warehouse)
    return etl.get_row_counts(warehouse)


def load(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Append raw files to staging, then transform all staged data and append it to the star schema."""
    load_id = args.load_id or new_load_id()
    print(f"Load {load_id}; pass it as --load-id to resume after a stop", flush=True)
    tables = STAGING_TABLES if args.staging_only else WAREHOUSE_TABLES
    etl.run_etl(
        warehouse,
        etl.RawFiles(args.logs, args.manifest, args.songs),
        load_id,
        strict=args.strict,
        tables=tables,
        after_commit=lambda table: print(f"Committed {table.name}", flush=True),
    )
    return _get_load_summary(warehouse, load_id, tables)


def _get_load_summary(
    warehouse: Warehouse, load_id: str, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    staged_events = warehouse.read(STAGING_EVENTS, bookkeeping=True).filter(
        col(LOAD_ID) == load_id
    )
    if invalid_ts_count := staged_events.filter(~is_valid_epoch_millis()).count():
        print(
            f"Requests with a time outside the years 1 to 9999, which counts as null: {invalid_ts_count}",
            flush=True,
        )
    return etl.get_load_summary(warehouse, load_id, tables)


def load_new(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Incrementally load files added since this command last ran, and update the star schema from them."""
    load_id = incremental.load_new_files(
        warehouse, etl.RawFiles(args.logs, args.manifest, args.songs)
    )
    print(f"Load {load_id}" if load_id else "No file is new", flush=True)
    return _get_load_summary(warehouse, load_id or new_load_id())


def reload(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Like load-new, but also replace records from modified files and delete records from removed files."""
    load_id = incremental.reload_files(
        warehouse, etl.RawFiles(args.logs, args.manifest, args.songs), args.verify
    )
    file_changes = warehouse.read_loads(incremental.LOADED_FILES, {load_id} - {None})
    return file_changes.groupBy(LOAD_ID, "table_name", "change").agg(
        count("*").alias("files")
    )


def show_history(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Show written and rejected row counts per load and table, most recent load first."""
    return history.get_load_history(warehouse).orderBy(
        desc("generation"), desc("load_no"), "recorded_at"
    )


def undo(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Roll back a load by deleting its rows from every table."""
    corrections.undo_load(warehouse, args.load_id)
    return etl.get_row_counts(warehouse)


def replay(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Revalidate quarantined records with a corrected manifest or wider columns, and stage those that pass."""
    widths = {name: int(width) for name, width in args.width}
    events_table, songs_table = (
        warehouse.definition(table) for table in STAGING_TABLES
    )
    if (
        unknown_columns := widths.keys()
        - events_table.columns.keys()
        - songs_table.columns.keys()
    ):
        raise ValueError(
            f"No staging table has the column {', '.join(sorted(unknown_columns))}"
        )
    for table, json_paths in (
        (events_table, read_manifest(warehouse.spark, args.manifest, events_table)),
        (songs_table, paths_from_column_names(songs_table)),
    ):
        widened_table = corrections.with_column_widths(
            table,
            **{name: width for name, width in widths.items() if name in table.columns},
        )
        corrections.replay_quarantine(warehouse, widened_table, json_paths)
    rejected_counts = (
        corrections.get_replayable_records(warehouse)
        .groupBy("table_name")
        .agg(count("*").alias("rejected"))
    )
    return (
        etl.get_row_counts(warehouse, STAGING_TABLES)
        .join(rejected_counts, "table_name", "left")
        .fillna(0)
    )


def add_column(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Add a column to staging_events without reloading it. The manifest then needs an additional JSON path."""
    warehouse.add_columns(STAGING_EVENTS, {args.name: args.type})


def compact(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Compact the small files written by streaming jobs. Stop the streams first."""
    warehouse.create(STAGING_EVENTS)
    return etl.get_row_counts(warehouse, loads.compact_streamed(warehouse))


def load_folders(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Stage raw files by folder, rejecting any folder that contains an invalid record."""
    warehouse.create(*STAGING_TABLES)
    results = [
        staging.load_folders(warehouse, *raw_input)
        for raw_input in _build_raw_inputs(warehouse, args)
    ]
    return union_all(results).orderBy("status", "table_name", "folder")


def check(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """List and quarantine the raw records that a load would reject, without staging anything."""
    return raw.report_load_errors(
        warehouse, _build_raw_inputs(warehouse, args, files.read_numbered_lines)
    )


def profile(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """List the JSON keys and types in raw files, starting with those that a load would drop."""
    return raw.key_profile(_build_raw_inputs(warehouse, args)).orderBy(
        "is_loaded", "table_name", "json_key"
    )


def refresh(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Rebuild the star schema from staging, overwriting its contents."""
    star.refresh_star(warehouse, *_read_staging_inputs(warehouse))
    return etl.get_row_counts(warehouse, STAR_TABLES)


def merge(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Merge the loads staged since the last merge into songplays, users and current_songs."""
    incremental.merge_new_loads(warehouse)
    return etl.get_row_counts(warehouse, [SONGPLAYS, USERS, dimensions.CURRENT_SONGS])


def repair(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Deduplicate facts from repeated loads, and add placeholder rows for users missing from the dimension."""
    facts.deduplicate_facts(warehouse)
    dimensions.infer_missing_users(warehouse)
    return etl.get_row_counts(warehouse, [SONGPLAYS, USERS])


def purge(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Delete listeners with closed accounts from the staged events, the star schema and the derived tables."""
    purge_derived_tables(
        warehouse, cleanup.get_closed_accounts(warehouse.read(STAGING_EVENTS))
    )
    return cleanup.purge_closed_accounts(warehouse)


def export_plays(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Export the facts with their song and listener attributes to the denormalized table plays_wide."""
    export.export_plays(
        warehouse,
        warehouse.read(SONGPLAYS),
        warehouse.read(USERS),
        _read_staging_inputs(warehouse)[1],
    )
    return etl.get_row_counts(warehouse, [export.PLAYS_WIDE])


def export_listeners(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Export each listener's staged events, facts and user dimension rows as JSON documents."""
    tables = map(warehouse.definition, (STAGING_EVENTS, SONGPLAYS, USERS))
    listener_data.export_listeners(
        warehouse, {table.name: warehouse.read(table) for table in tables}
    )
    return etl.get_row_counts(warehouse, [listener_data.LISTENER_DOCUMENTS])


def hand_out(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Give one listener's documents from the last export-listeners."""
    return listener_data.get_listener_documents(warehouse, args.user_id)


def report(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Show the top listeners, the subscription mix and the top artists."""
    if args.source == "totals":
        return report_totals.read_materialized_reports(warehouse)
    return reports.standard_reports(
        publishing.open_star(warehouse) if args.source == "published" else warehouse
    )


def update_reports(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Incrementally update the three materialized reports from changes to the star schema."""
    report_totals.update_reports(warehouse)
    return report_totals.read_materialized_reports(warehouse)


def publish(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build a version of the star schema from staging and publish its five tables atomically."""
    version = publishing.publish_star(
        warehouse, args.version, lambda table: print(f"Wrote {table.name}", flush=True)
    )
    print(
        f"Published version {version}; readable: {publishing.list_readable_versions(warehouse)}"
    )


def release(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Free the storage used by a superseded published version."""
    publishing.release_version(warehouse, args.version)


def distribute(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Distribute the seven warehouse tables across slices by their join keys."""
    for table in WAREHOUSE_TABLES:
        layouts.set_layout(
            warehouse,
            table,
            layouts.get_standard_layout(table, args.slices, args.compression),
        )


def set_layout(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Set a table's distribution key, sort key and compression codec. Pass no options to clear them."""
    layouts.set_layout(
        warehouse,
        TABLES[args.table],
        Layout(args.key, args.slices, args.sort, args.compression),
    )


def cluster(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Cluster a table by the given columns so that a lookup on any one of them skips most of the data."""
    layouts.cluster_table(warehouse, TABLES[args.table], args.columns)


def lookup(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Show the rows where a column equals a value. For the fact table's start_time, pass a date."""
    return layouts.lookup_rows(
        warehouse, TABLES[args.table], **{args.column: args.value}
    )


def archive_rows(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Move events or facts from before a cutoff date into a monthly archive."""
    archive.archive_rows(warehouse, args.archive, TABLES[args.table], args.before)
    return etl.get_row_counts(warehouse, [TABLES[args.table]])


def restore(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Move one month of events or facts back from the archive."""
    archive.restore_month(
        warehouse,
        args.archive,
        TABLES[args.table],
        date.fromisoformat(f"{args.month}-01"),
    )
    return etl.get_row_counts(warehouse, [TABLES[args.table]])


def discover_keys(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Find a table's candidate keys: the minimal column sets that uniquely identify its rows."""
    return discovery.find_minimal_keys(
        warehouse.read(warehouse.definition(TABLES[args.table])), args.columns
    )


def diff(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """List the keys of star schema rows that were added, removed or changed since an earlier build."""
    return builds.diff_warehouses(warehouse.spark, args.old, warehouse.location)


def audit_keys(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """List null and duplicate keys in the star schema."""
    return keys.key_violations((table, warehouse.read(table)) for table in STAR_TABLES)


def audit_joins(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Count the fact rows that dimension joins would drop or duplicate."""
    dimension_tables = [
        (table, warehouse.read(table)) for table in (USERS, SONGS, ARTISTS)
    ]
    return keys.join_losses(warehouse.read(SONGPLAYS), dimension_tables)


def write_snapshot(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export the warehouse to a new snapshot directory for use with the named queries."""
    snapshot.write_snapshot(warehouse, args.folder)


def stream_logs(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stream log files into staging as they arrive, processing each line exactly once."""
    job = loads.stage_events(
        read_manifest(
            warehouse.spark, args.manifest, warehouse.definition(STAGING_EVENTS)
        )
    )
    feed = FileFeed(warehouse, "logs", args.logs, args.files_per_batch)
    feed.discover()
    runner.watch(
        runner.start(warehouse, "logs", feed.lines(), job, args.every),
        feed.discover,
        args.look_every,
    )


def stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from newly staged events."""

    def process_batch(warehouse: Warehouse, batch_df: DataFrame, load_id: str) -> None:
        job(warehouse, snapshot.as_app_log(batch_df), load_id)

    job = (
        loads.merge_facts(_read_staging_inputs(warehouse)[1])
        if args.job == "songplays"
        else EVENT_JOBS[args.job]
    )
    runner.follow(
        warehouse, args.job, STAGING_EVENTS, process_batch, args.every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playmart", description="A Spark warehouse for a music app."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    uri_flag_help = {
        "--warehouse": "folder that holds the warehouse's tables",
        "--logs": "prefix of the JSON-lines log files",
        "--manifest": "JSON file whose 'jsonpaths' fill the columns of staging_events",
        "--songs": "prefix of the catalog files, one JSON record each",
        "--archive": "folder that holds the archive's tables",
    }

    def add_command(
        name: str, handler: Callable, *required_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, output=None)
        for flag in ("--warehouse", *required_flags):
            subparser.add_argument(
                flag, required=True, metavar="URI", help=uri_flag_help[flag]
            )
        return subparser

    def add_output_option(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--output",
            metavar="URI",
            help="write the whole result to this new Parquet folder",
        )

    def add_table_command(
        name: str, handler: Callable, *required_flags: str, tables=WAREHOUSE_TABLES
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, *required_flags)
        subparser.add_argument("table", choices=[table.name for table in tables])
        return subparser

    raw_file_flags = ("--logs", "--manifest", "--songs")
    add_command("reset", reset)
    load_parser = add_command("load", load, *raw_file_flags)
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad record instead of quarantining it",
    )
    load_parser.add_argument(
        "--load-id", help="name of the load; repeat it to resume a stopped one"
    )
    load_parser.add_argument(
        "--staging-only",
        action="store_true",
        help="stop after staging, to merge or refresh later",
    )
    add_command("load-new", load_new, *raw_file_flags)
    add_command("reload", reload, *raw_file_flags).add_argument(
        "--verify",
        action="store_true",
        help="compare the content of files whose size and time are unchanged, too",
    )
    add_output_option(add_command("history", show_history))
    add_command("undo", undo).add_argument(
        "load_id", help="the id that the load printed"
    )
    add_command("replay", replay, "--manifest").add_argument(
        "--width",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "BYTES"),
        help="a wider limit for a text",
    )
    add_column_parser = add_command("add-column", add_column)
    add_column_parser.add_argument("name", help="the new column")
    add_column_parser.add_argument(
        "type", choices=["string", "smallint", "int", "bigint", "double"]
    )
    add_command("compact", compact)
    add_output_option(add_command("load-folders", load_folders, *raw_file_flags))
    add_output_option(add_command("check", check, *raw_file_flags))
    add_output_option(add_command("profile", profile, *raw_file_flags))
    add_command("refresh", refresh)
    add_command("merge", merge)
    add_command("repair", repair)
    add_command("purge", purge)
    add_command("export", export_plays)
    add_command("export-listeners", export_listeners)
    listener_data_parser = add_command("listener-data", hand_out)
    listener_data_parser.add_argument("user_id", type=int)
    report_parser = add_command("report", report)
    report_parser.add_argument(
        "--source",
        choices=["live", "published", "totals"],
        default="live",
        help="what to read",
    )
    add_command("update-reports", update_reports)
    add_command("publish", publish).add_argument(
        "--version", type=int, help="by default the next, or the one that stopped"
    )
    add_command("release", release).add_argument("version", type=int)

    layout_parser = add_table_command("layout", set_layout)
    layout_parser.add_argument(
        "--key", nargs="+", default=(), metavar="COLUMN", help="the distribution key"
    )
    layout_parser.add_argument(
        "--sort",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="the order within each file",
    )
    for subparser in (layout_parser, add_command("distribute", distribute)):
        subparser.add_argument(
            "--slices",
            type=int,
            default=16,
            help="about as many as the cluster has cores",
        )
        subparser.add_argument(
            "--compression", choices=["uncompressed", "snappy", "gzip", "lz4", "zstd"]
        )
    add_table_command("cluster", cluster).add_argument(
        "columns", nargs="+", metavar="COLUMN"
    )
    lookup_parser = add_table_command("lookup", lookup)
    lookup_parser.add_argument("column")
    lookup_parser.add_argument("value")
    archive_parser = add_table_command(
        "archive", archive_rows, "--archive", tables=archive.ARCHIVED_TABLES
    )
    archive_parser.add_argument(
        "before",
        type=date.fromisoformat,
        help="the first day that stays, as YYYY-MM-DD",
    )
    add_table_command(
        "restore", restore, "--archive", tables=archive.ARCHIVED_TABLES
    ).add_argument("month", help="YYYY-MM")

    discover_keys_parser = add_table_command("discover-keys", discover_keys)
    discover_keys_parser.add_argument(
        "columns", nargs="*", metavar="COLUMN", help="those to consider; by default all"
    )
    diff_parser = add_command("diff", diff)
    diff_parser.add_argument(
        "old", metavar="URI", help="the warehouse of the earlier build"
    )
    for subparser in (
        listener_data_parser,
        report_parser,
        lookup_parser,
        discover_keys_parser,
        diff_parser,
    ):
        add_output_option(subparser)
    add_output_option(add_command("audit-keys", audit_keys))
    add_output_option(add_command("audit-joins", audit_joins))
    add_command("snapshot", write_snapshot).add_argument(
        "folder", help="new folder for the snapshot"
    )
    stream_logs_parser = add_command("stream-logs", stream_logs, "--logs", "--manifest")
    stream_logs_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    stream_logs_parser.add_argument(
        "--look-every",
        type=int,
        default=60,
        metavar="SECONDS",
        help="how often to list the files",
    )
    stream_parser = add_command("stream", stream)
    stream_parser.add_argument("job", choices=["songplays", *EVENT_JOBS])
    for subparser in (stream_logs_parser, stream_parser):
        subparser.add_argument(
            "--every",
            help="interval to keep running at, like '5 minutes'; else catch up and end",
        )

    subparsers.add_parser("list", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a snapshot folder."
    )
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="see the command 'list'",
    )
    query_parser.add_argument(
        "--data", required=True, metavar="URI", help="the snapshot folder"
    )
    add_output_option(query_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run one command. Job exceptions propagate to the caller."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "query":
        result = discover_queries()[args.name](spark, args.data)
    else:
        result = args.run(Warehouse(spark, args.warehouse), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
