"""Warehouse table definitions: two staging tables and a star schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field

DEFAULT_TEXT_BYTES = 256

# Metadata columns. They are stored alongside the declared columns and excluded from reads by default.
LOAD_ID = "load_id"
SOURCE_FILE = "source_file"
STAGED_ON = "staged_on"
STARTED_ON = "started_on"
CHANGE = "change"


@dataclass(frozen=True)
class Layout:
    """A table's physical file layout. It is saved in the table metadata and never affects row contents.

    distributed_by: the bucketing columns, whose hash assigns each row to one of `slices` buckets. Tables with the same
        bucket count co-locate equal keys, so joins and aggregations on those keys need no shuffle.
    sorted_by: the columns each file is sorted by, ascending with nulls first.
    compression: the Parquet codec. Defaults to the codec set in the session, or else zstd.
    looked_up_by: the columns for which Bloom filters are written.
    """

    distributed_by: tuple[str, ...] = ()
    slices: int = 16
    sorted_by: tuple[str, ...] = ()
    compression: str | None = None
    looked_up_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for name in ("distributed_by", "sorted_by", "looked_up_by"):
            object.__setattr__(self, name, tuple(getattr(self, name)))


@dataclass(frozen=True)
class Table:
    """A table's name, schema and layout.

    key: the primary key. It is saved in the table metadata but never enforced.
    widths: overrides of the default byte limit for string columns, enforced by raw loads and strict inserts.
    day: the date partition column, if any.
    by_load: whether the table is partitioned by load id, which makes loads idempotent.
    traced: whether each row records its lineage: the source file and staging date.
    dated_by: a timestamp column whose date is also stored, since Spark can only skip Parquet files by the date.
    signed: the weight column that makes each load a changelog. It is summed over rows that match on all other columns,
        and a sum of 0 means the row is deleted. Either a declared count column or CHANGE (1 = insert, -1 = delete).
    layout: the layout used when the table is created. After that, the saved layout takes precedence.
    """

    name: str
    columns: Mapping[str, str] = field(hash=False)
    key: str | None = None
    widths: Mapping[str, int | None] = field(default_factory=dict, hash=False)
    day: str | None = None
    by_load: bool = True
    traced: bool = False
    dated_by: str | None = None
    signed: str | None = None
    layout: Layout = field(default=Layout(), compare=False)

    def width(self, column: str) -> int | None:
        """Return the column's limit in UTF-8 bytes, or None if it has none."""
        return (
            self.widths.get(column, DEFAULT_TEXT_BYTES)
            if self.columns[column] == "string"
            else None
        )

    @property
    def partition_columns(self) -> list[str]:
        return ([self.day] if self.day else []) + ([LOAD_ID] if self.by_load else [])

    @property
    def stored_columns(self) -> dict[str, str]:
        """Declared and metadata columns with their types, partition columns last."""
        types = {**self.columns, LOAD_ID: "string"}
        if self.traced:
            types |= {SOURCE_FILE: "string", STAGED_ON: "date"}
        if self.dated_by:
            types[STARTED_ON] = "date"
        if self.signed:
            types[self.signed] = "bigint"
        data_columns = [name for name in types if name not in (self.day, LOAD_ID)]
        return {name: types[name] for name in data_columns + self.partition_columns}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Render columns and their types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


# One row per app request. A path manifest maps to these columns by position.
STAGING_EVENTS = Table(
    "staging_events",
    {
        "artist": "string",
        "auth": "string",
        "firstname": "string",
        "gender": "string",
        "iteminsession": "smallint",
        "lastname": "string",
        "length": "double",
        "level": "string",
        "location": "string",
        "method": "string",
        "page": "string",
        "registration": "bigint",
        "sessionid": "bigint",
        "song": "string",
        "status": "smallint",
        "ts": "bigint",
        "useragent": "string",
        "userid": "bigint",
    },
    widths={"gender": 1, "method": 3},
    traced=True,
)

# One row per delivered catalog record. JSON keys map to these columns by name.
STAGING_SONGS = Table(
    "staging_songs",
    {
        "num_songs": "int",
        "artist_id": "string",
        "artist_latitude": "double",
        "artist_longitude": "double",
        "artist_location": "string",
        "artist_name": "string",
        "song_id": "string",
        "title": "string",
        "duration": "double",
        "year": "smallint",
    },
    widths={"artist_id": 20, "song_id": 19},
    traced=True,
)

SONGPLAYS = Table(
    "songplays",
    {
        "songplay_id": "bigint",
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "level": "string",
        "song_id": "string",
        "artist_id": "string",
        "session_id": "bigint",
        "location": "string",
        "user_agent": "string",
    },
    key="songplay_id",
    widths={"song_id": 19, "artist_id": 20},
    dated_by="start_time",
)

USERS = Table(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    key="user_id",
    widths={"gender": 1},
)

SONGS = Table(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "smallint",
        "duration": "double",
    },
    key="song_id",
)

ARTISTS = Table(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    key="artist_id",
)

TIME = Table(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    key="start_time",
)

# Raw records rejected during a load. As an audit trail, it is preserved when the warehouse is reset. Each entry
# records the warehouse generation at the time, or null if the record was only validated.
QUARANTINE = Table(
    "quarantine",
    {
        "table_name": "string",
        "path": "string",
        "line_no": "bigint",
        "reason": "string",
        "column_name": "string",
        "record_bytes": "bigint",
        "record": "string",
        "generation": "int",
    },
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
WAREHOUSE_TABLES = STAGING_TABLES + STAR_TABLES

# The columns that identify a fact: all except the surrogate key.
FACT_COLUMNS = [name for name in SONGPLAYS.columns if name != SONGPLAYS.key]
