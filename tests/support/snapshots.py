"""Helpers for building small test snapshots. All names, titles and records are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playmart.functions.times import DAY_MS, HOUR_MS, midnight_millis
from playmart.schemas import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS, USERS
from playmart.sources.manifest import LOG_KEYS

EPOCH = datetime(1970, 1, 1)
FIRST_DAY = date(2024, 12, 27)
START_MS = midnight_millis(FIRST_DAY)
NAN, INF = float("nan"), float("inf")

ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SNAPSHOT_SCHEMAS = {
    "app_log": {**STAGING_EVENTS.columns, "log_date": "date"},
    "song_catalog": {**STAGING_SONGS.columns, "delivered_on": "date"},
    "log_lines": {"path": "string", "line_no": "bigint", "line": "string"},
    "song_files": {"path": "string", "body": "string"},
    "stored_songplays": SONGPLAYS.columns,
    "stored_users": USERS.columns,
}


def arrow_table(columns: Mapping[str, str], rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()]),
    )


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with a snapshot table's schema. Omitted columns are null."""
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in SNAPSHOT_SCHEMAS[table].items()
    )
    return spark.createDataFrame(arrow_table(SNAPSHOT_SCHEMAS[table], rows), schema)


def write_snapshot(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every snapshot table as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in SNAPSHOT_SCHEMAS.items():
        pq.write_table(
            arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: Path | str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def make_play(
    userid: int | None,
    offset_ms: int | None,
    artist: str | None = "Ava",
    song: str | None = "One",
    **overrides,
) -> dict:
    """Build a play event `offset_ms` after `START_MS`. Its `log_date` defaults to `FIRST_DAY`."""
    ts = None if offset_ms is None else START_MS + offset_ms
    defaults = {
        "page": "NextSong",
        "level": "free",
        "sessionid": 1,
        "log_date": FIRST_DAY,
    }
    return {
        "userid": userid,
        "ts": ts,
        "artist": artist,
        "song": song,
        **defaults,
        **overrides,
    }


def make_song(
    song_id: str | None,
    artist_name: str | None = "Ava",
    title: str | None = "One",
    **overrides,
) -> dict:
    defaults = {"artist_id": "AR1", "duration": 200.0, "delivered_on": FIRST_DAY}
    return {
        "song_id": song_id,
        "artist_name": artist_name,
        "title": title,
        **defaults,
        **overrides,
    }


def day(offset_days: int) -> date:
    return FIRST_DAY + timedelta(days=offset_days)


ARTISTS = [
    "Ava",
    "ava",
    " Ava",
    "Bo  Jo",
    "Bo Jo",
    "Zoé",
    "Zoe\u0301",
    "Ünal",
    "Ａ wide",
    "🎸 band",
    "",
    " ",
    "Cy",
    "Di",
]
TITLES = [
    "One",
    "ONE",
    "one\t",
    "Morning",
    "Mornign",
    "Morning!",
    "orning",
    "Mörning🎵",
    "Evening sun",
    "Evenin sunn",
    "",
]
# Gaps between events, chosen to fall on either side of the jobs' time thresholds.
GAPS_MS = [
    0,
    0,
    1,
    999,
    1_000,
    29_999,
    30_000,
    200_000,
    200_000,
    1_799_999,
    1_800_000,
    1_800_001,
    HOUR_MS,
    HOUR_MS + 1,
]
PAGES = (
    ["NextSong"] * 12
    + ["Advert"] * 3
    + ["UpgradeOffer", "UpgradeDone"] * 2
    + ["Home", "nextsong", "NextSong "]
)
USER_AGENTS = [
    '"Tune/1.2 (Pear 9; arm) Kit/5"',
    "Tune/2 (Fig)",
    "plain",
    "(x",
    "/()",
    '"',
    "",
    "a(b/c;d",
    "é" * 129,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random low-cardinality tables so that ties, duplicates, nulls and boundary values are common."""
    rng = random.Random(seed)

    def choice_or_null(values: Iterable, null_rate: float = 0.05):
        return None if rng.random() < null_rate else rng.choice(list(values))

    def make_user_fields(first_name_col: str, last_name_col: str) -> dict:
        names = ["Al", "Alf", "al", "f", "Émi"]
        levels = ["free"] * 5 + ["paid"] * 3 + ["Paid"]
        return {
            first_name_col: choice_or_null(names),
            last_name_col: choice_or_null(names),
            "gender": choice_or_null(["F", "M", "XX"]),
            "level": choice_or_null(levels),
        }

    log = []
    for _ in range(260):
        userid = choice_or_null([1] * 8 + list(range(-1, 22)))
        sessionid = choice_or_null(range(6))
        ts = rng.choice(
            [START_MS + rng.choice([0, 1, 2, 4, 5, 6, 12, 36]) * DAY_MS] * 15 + [0]
        ) - rng.choice(GAPS_MS)
        for _ in range(rng.randint(1, 14)):
            ts += rng.choice(GAPS_MS)
            delivery_day = max((ts - START_MS) // DAY_MS, 0) + rng.choice(
                [0] * 6 + [-1, 1, 2, 3, 8]
            )
            request = {
                **make_user_fields("firstname", "lastname"),
                "userid": choice_or_null([userid], 0.1),
                "sessionid": sessionid,
                "iteminsession": choice_or_null(range(-1, 250)),
                "ts": choice_or_null([ts], 0.02),
                "page": (
                    "CloseAccount" if rng.random() < 0.002 else choice_or_null(PAGES)
                ),
                "artist": choice_or_null(ARTISTS),
                "song": choice_or_null(TITLES),
                "length": choice_or_null(
                    [
                        200.0,
                        200.0,
                        201.0,
                        200.9,
                        0.5,
                        1.0,
                        0.0,
                        -0.0,
                        -1.0,
                        3600.0,
                        86_400.0,
                        86_401.0,
                        NAN,
                        INF,
                    ]
                ),
                "location": choice_or_null(["North", "north", "South", ""]),
                "registration": choice_or_null(
                    [START_MS - rng.randrange(-9, 30) * DAY_MS], 0.6
                ),
                "status": choice_or_null([200, 200, 399, 400, 503]),
                "useragent": choice_or_null(USER_AGENTS),
                "method": choice_or_null(["GET", "POST"]),
                "log_date": day(delivery_day),
            }
            log += [request] + [
                {**request, "log_date": day(delivery_day + rng.choice([0, 4]))}
            ] * rng.choice([0] * 6 + [1, 2])

    coordinates = [
        (0.0, 0.0),
        (0.0, 179.9),
        (0.1, -179.9),
        (90.0, 5.0),
        (89.8, -120.0),
        (48.0, 11.0),
        (91.0, 0.0),
        (NAN, 1.0),
    ]
    catalog = []
    for _ in range(150):
        latitude, longitude = rng.choice(coordinates)
        record = {
            "song_id": choice_or_null(f"S{n}" for n in range(110)),
            "artist_id": choice_or_null(f"A{n}" for n in range(60)),
            "artist_name": choice_or_null(ARTISTS[:-1]),
            "title": choice_or_null(TITLES[:-2] + [""]),
            "duration": choice_or_null(
                [
                    197.9,
                    198.0,
                    199.5,
                    200.0,
                    202.0,
                    202.1,
                    204.0,
                    0.0,
                    -1.0,
                    1e300,
                    NAN,
                    INF,
                ]
            ),
            "year": choice_or_null([0, -5, 1989, 1990, 2024]),
            "artist_location": choice_or_null(["", "Oslo", "oslo"], 0.3),
            "artist_latitude": choice_or_null(
                [latitude - rng.choice([0, 0, 1e-6, 1e-4, 0.01, 0.3, 0.45])]
            ),
            "artist_longitude": choice_or_null([longitude]),
            "delivered_on": day(rng.choice([-90, -60, -57, -56, 0, 2, 9])),
        }
        catalog += [record] * rng.choice([1, 1, 1, 2])

    catalog_by_track = {
        (record["artist_name"], record["title"]): record for record in catalog
    }
    matched_events = [
        row
        for row in rng.sample(log, 400)
        if (row["artist"], row["song"]) in catalog_by_track
    ]
    songplays = [
        {
            "songplay_id": 3 * index + 1,
            "start_time": (
                None
                if row["ts"] is None
                else EPOCH + timedelta(seconds=int(row["ts"] / 1000))
            ),
            "user_id": row["userid"],
            "level": row["level"],
            "song_id": choice_or_null(
                [catalog_by_track[row["artist"], row["song"]]["song_id"]] * 9 + ["gone"]
            ),
            "artist_id": catalog_by_track[row["artist"], row["song"]]["artist_id"],
            "session_id": row["sessionid"],
            "location": row["location"],
            "user_agent": row["useragent"],
        }
        for index, row in enumerate(matched_events + matched_events[:20])
    ]
    users = [
        {
            "user_id": choice_or_null(range(3, 30)),
            **make_user_fields("first_name", "last_name"),
        }
        for _ in range(40)
    ]
    return {
        "app_log": log,
        "song_catalog": catalog,
        "stored_songplays": songplays,
        "stored_users": users + users[:5],
        "log_lines": _generate_log_lines(log[:300], rng),
        "song_files": _generate_song_files(catalog, rng),
    }


def _maybe_corrupt(text: str, rng: random.Random) -> str:
    """Return a blank or corrupted variant of `text` 10% of the time, otherwise `text` unchanged."""
    corrupt_variants = [
        "",
        " \t",
        text[:-9],
        text + text,
        f"[{text}]",
        text[:-1] + ',"x":1,"x":2}',
        text[:-1] + ',"x":{"y":1,"y":2}}',
    ]
    return rng.choice(corrupt_variants) if rng.random() < 0.1 else text


def _generate_log_lines(requests: list[dict], rng: random.Random) -> list[dict]:
    paths = [
        "logs/a/1.json",
        "logs/a/2.json",
        "logs/b c/1.json",
        "top.json",
        "/root.json",
    ]
    records = [
        json.dumps({key: row.get(key.lower()) for key in LOG_KEYS}) for row in requests
    ]
    lines = [
        {"path": rng.choice(paths), "line": _maybe_corrupt(text, rng)}
        for text in records
    ]
    lines += [
        {"path": "logs/clean/1.json", "line": '{"page":"NextSong","userId":"7"}'}
    ] * 2
    lines += [{"path": "logs/blank/1.json", "line": ""}]
    return [{**line, "line_no": line_no} for line_no, line in enumerate(lines, 1)]


def _generate_song_files(records: list[dict], rng: random.Random) -> list[dict]:
    bodies = [
        json.dumps(
            {key: row.get(key) for key in STAGING_SONGS.columns},
            indent=rng.choice([None, 2]),
        )
        for row in records
    ]
    return [
        {
            "path": f"songs/{rng.choice('ABCDEF')}/{rng.choice('ABCDEF')}/{index}.json",
            "body": _maybe_corrupt(body, rng),
        }
        for index, body in enumerate(bodies)
    ]
