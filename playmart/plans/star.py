"""Build the star schema from the staging tables and write it to the warehouse.

The dimensions preserve the staged data as is, including null and duplicate keys. `playmart.quality` reports those,
and `playmart.maintenance` maintains dimensions with one row per key.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from playmart.functions.events import TRACK_KEY, is_play
from playmart.functions.times import (
    SECOND_MS,
    calendar_parts,
    is_valid_epoch_millis,
    second_timestamp,
    truncated_div,
)
from playmart.operators.bloom import semi_join
from playmart.operators.codes import Codebook, code_column
from playmart.operators.joins import get_distinct_new_rows, fits_broadcast, lookup_join
from playmart.operators.matches import distinct_join
from playmart.operators.numbering import get_next_surrogate_key, with_surrogate_key
from playmart.schemas import (
    ARTISTS,
    FACT_COLUMNS,
    LOAD_ID,
    SONGPLAYS,
    SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    Table,
)
from playmart.session import unpacking_tasks
from playmart.sources.snapshot import Snapshot
from playmart.sources.warehouse import Warehouse, new_load_id

RESERVED_IDS_TOPIC = "reserved_ids"
# Low-cardinality string columns that account for most of a play's size in bytes.
CLIENT_COLUMNS = ("location", "useragent")


def filter_plays(events: DataFrame) -> DataFrame:
    """Return the requests that started a song."""
    return events.filter(is_play())


def select_catalog_tracks(catalog: DataFrame, *columns: str) -> DataFrame:
    """Select the catalog's artist name and title, aliased to the log's column names, plus any extra `columns`."""
    return catalog.select(
        col("artist_name").alias("artist"), col("title").alias("song"), *columns
    )


def join_plays_to_tracks(events: DataFrame, tracks: DataFrame) -> DataFrame:
    """Inner join plays to `tracks` on exact artist and song, spreading hot keys across tasks to avoid skew."""
    return lookup_join(
        filter_plays(events),
        tracks,
        TRACK_KEY,
        spread_by=["userid"],
        heat_from=filter_plays(events),
    )


def match_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per play and song with the same artist name and title. Unmatched plays are dropped."""
    return join_plays_to_tracks(
        events, select_catalog_tracks(catalog, "song_id", "artist_id").distinct()
    )


def get_fact_columns() -> list[Column]:
    """Return the eight fact columns, selected from a matched play."""
    return [
        second_timestamp("ts").alias("start_time"),
        col("userid").alias("user_id"),
        col("level"),
        col("song_id"),
        col("artist_id"),
        col("sessionid").alias("session_id"),
        col("location"),
        col("useragent").alias("user_agent"),
    ]


def build_facts(
    events: DataFrame, catalog: DataFrame, existing_facts: DataFrame | None = None
) -> DataFrame:
    """Build the play facts that are not in `existing_facts`, without ids.

    Identical plays within the same second are deduplicated, and a play that matches two songs yields two facts.

    If the catalog is too large to broadcast, the plays are shuffled with their client columns dictionary-encoded.
    Deduplication reuses the join's shuffle; only the comparison with `existing_facts` needs a second one.
    """
    tracks = select_catalog_tracks(catalog, "song_id", "artist_id")
    if fits_broadcast(tracks.distinct()):
        matched = join_plays_to_tracks(events, tracks.distinct()).select(
            *get_fact_columns()
        )
        return (
            matched.distinct()
            if existing_facts is None
            else get_distinct_new_rows(matched, existing_facts)
        )
    codebook = Codebook.of(filter_plays(events), CLIENT_COLUMNS)
    code_columns = list(map(code_column, CLIENT_COLUMNS))
    encoded_plays = codebook.shorten(filter_plays(events), CLIENT_COLUMNS)
    if existing_facts is None:
        epoch_second = truncated_div(
            when(is_valid_epoch_millis(), col("ts")), SECOND_MS
        ).alias("second")
        truncated_plays = encoded_plays.select(
            *TRACK_KEY,
            epoch_second,
            "userid",
            "sessionid",
            "level",
            *CLIENT_COLUMNS,
            *code_columns,
        )
        encoded_facts = distinct_join(
            truncated_plays, tracks, TRACK_KEY, heat_from=filter_plays(events)
        )
        return (
            codebook.restore(encoded_facts, CLIENT_COLUMNS)
            .withColumn("ts", col("second") * SECOND_MS)
            .select(*get_fact_columns())
        )
    matched = lookup_join(
        encoded_plays,
        tracks.distinct(),
        TRACK_KEY,
        spread_by=["userid"],
        heat_from=filter_plays(events),
    )
    matched = matched.select(*get_fact_columns(), *code_columns).withColumnRenamed(
        "user_agent", "useragent"
    )
    encoded_facts = get_distinct_new_rows(
        matched,
        codebook.shorten(
            existing_facts.withColumnRenamed("user_agent", "useragent"), CLIENT_COLUMNS
        ),
    )
    return (
        codebook.restore(encoded_facts, CLIENT_COLUMNS)
        .withColumnRenamed("useragent", "user_agent")
        .select(*FACT_COLUMNS)
    )


def build_snapshot_facts(snapshot: Snapshot) -> DataFrame:
    return build_facts(snapshot.app_log, snapshot.song_catalog)


def with_songplay_ids(new_facts: DataFrame, first_id: int = 1) -> DataFrame:
    """Assign surrogate keys to deduplicated facts. Sorting by time lets later merges skip most data files."""
    return with_surrogate_key(
        new_facts.sortWithinPartitions("start_time"), SONGPLAYS.key, seed=first_id
    )


def reserve_songplay_ids(warehouse: Warehouse, facts_to_remove: DataFrame) -> None:
    """Reserve the ids of facts that are about to be removed, so that later facts do not reuse them."""
    warehouse.journal(RESERVED_IDS_TOPIC).add(
        first_free=get_next_songplay_id(warehouse, facts_to_remove)
    )


def get_next_songplay_id(
    warehouse: Warehouse, existing_facts: DataFrame | None = None
) -> int:
    """Return the smallest id greater than all reserved ids and all ids in `existing_facts`."""
    first_free_id = warehouse.journal(RESERVED_IDS_TOPIC).last().get("first_free", 1)
    return (
        first_free_id
        if existing_facts is None
        else max(first_free_id, get_next_surrogate_key(existing_facts, SONGPLAYS.key))
    )


def read_other_loads(warehouse: Warehouse, table: Table, load_id: str) -> DataFrame:
    """Read the table with its metadata columns, excluding rows left by an interrupted attempt at this load."""
    return warehouse.read(table, bookkeeping=True).filter(col(LOAD_ID) != load_id)


def get_last_request_times(events: DataFrame) -> DataFrame:
    """Return each user's maximum `ts` across all pages. Anonymous requests are grouped as a single user."""
    return events.groupBy("userid").agg(F.max("ts").alias("ts"))


def get_plays_at_last_requests(events: DataFrame) -> DataFrame:
    """Return the plays whose timestamp matches the last request of any user, not necessarily the same user.

    Almost all non-matching plays are filtered out before the shuffle, regardless of the number of users.
    """
    return semi_join(filter_plays(events), get_last_request_times(events).select("ts"))


def get_user_columns() -> list[Column]:
    """Return the user dimension columns, selected from a request."""
    return [
        col("userid").alias("user_id"),
        col("firstname").alias("first_name"),
        col("lastname").alias("last_name"),
        col("gender"),
        col("level"),
    ]


def build_users_dim(events: DataFrame) -> DataFrame:
    """Build the user dimension. Duplicates are kept, and users whose last request was not a play are omitted."""
    return get_plays_at_last_requests(events).select(*get_user_columns())


def songs(catalog: DataFrame) -> DataFrame:
    """Build the song dimension: one row per distinct combination of song attributes, including unplayed songs."""
    return catalog.select(*SONGS.columns).distinct()


def get_artist_columns() -> list[Column]:
    """Return the artist dimension columns, selected from a catalog record."""
    attributes = (name for name in ARTISTS.columns if name != ARTISTS.key)
    return [
        col(ARTISTS.key),
        *(col(f"artist_{name}").alias(name) for name in attributes),
    ]


def build_artists_dim(catalog: DataFrame) -> DataFrame:
    """Build the artist dimension: one row per distinct combination of artist attributes."""
    return catalog.select(*get_artist_columns()).distinct()


def get_play_seconds(events: DataFrame) -> DataFrame:
    """Return the distinct play start times, truncated to seconds, including plays with no catalog match."""
    return (
        filter_plays(events)
        .select(second_timestamp("ts").alias("start_time"))
        .distinct()
    )


def build_time_dim(events: DataFrame) -> DataFrame:
    """Build the time dimension. Calendar parts are added after deduplication, so only one column is shuffled."""
    return get_play_seconds(events).withColumns(calendar_parts("start_time"))


def derive_table(
    table: Table, events: DataFrame, catalog: DataFrame, first_id: int = 1
) -> DataFrame:
    """Build the rows of one star table from the staged `events` and `catalog`."""
    builders: dict[str, Callable[[], DataFrame]] = {
        SONGPLAYS.name: lambda: with_songplay_ids(
            build_facts(events, catalog), first_id
        ),
        USERS.name: lambda: build_users_dim(events),
        SONGS.name: lambda: songs(catalog),
        ARTISTS.name: lambda: build_artists_dim(catalog),
        TIME.name: lambda: build_time_dim(events),
    }
    return builders[table.name]()


def scale_shuffle_partitions(
    table: Table, events: DataFrame
) -> AbstractContextManager[None]:
    """Return a context manager for building and writing a table.

    For the fact table, it scales the shuffle partitions so that a larger log produces more tasks, not larger ones.
    """
    return unpacking_tasks(events) if table == SONGPLAYS else nullcontext()


def append_table(
    warehouse: Warehouse,
    table: Table,
    events: DataFrame,
    catalog: DataFrame,
    load_id: str | None = None,
    counter: Observation | None = None,
) -> None:
    """Append the derived rows to one star table. Fact ids continue from the existing ones."""
    load_id = load_id or new_load_id()
    first_id = (
        get_next_songplay_id(warehouse, read_other_loads(warehouse, table, load_id))
        if table == SONGPLAYS
        else 1
    )
    with scale_shuffle_partitions(table, events):
        if table == SONGPLAYS and warehouse.definition(table).layout.distributed_by:
            # The write repartitions the facts by distribution key and sorts them, so sorting here would be redundant.
            facts_with_ids = with_surrogate_key(
                build_facts(events, catalog), SONGPLAYS.key, seed=first_id
            )
            client_values = (
                filter_plays(events)
                .select(*CLIENT_COLUMNS)
                .withColumnRenamed("useragent", "user_agent")
            )
            warehouse.append(
                table, facts_with_ids, load_id, counter, texts=client_values
            )
        else:
            warehouse.append(
                table, derive_table(table, events, catalog, first_id), load_id, counter
            )


def append_star(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    load_id: str | None = None,
) -> None:
    """Append to the fact table and the four dimensions, committing each separately. No table is truncated first."""
    load_id = load_id or new_load_id()
    for table in STAR_TABLES:
        append_table(warehouse, table, events, catalog, load_id)


def refresh_star(warehouse: Warehouse, events: DataFrame, catalog: DataFrame) -> None:
    """Rebuild the five star tables. Reruns are idempotent, and each table is replaced atomically."""
    for table in STAR_TABLES:
        with scale_shuffle_partitions(table, events):
            warehouse.replace(
                table,
                derive_table(table, events, catalog, get_next_songplay_id(warehouse)),
            )
