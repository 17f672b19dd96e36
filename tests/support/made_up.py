"""Generate event logs of any size and a matching song catalog. All names and user agents are synthetic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from playmart.schemas import STAGING_EVENTS, STAGING_SONGS

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NOON_MS = 1_733_054_400_000
# About 1,000 distinct 256-byte user agents that compress poorly.
LONG_CLIENT_SQL = (
    "concat(sha2(string(id % 997), 512), sha2(string(-1 - id % 997), 512))"
)


def _select_typed_columns(
    df: DataFrame, column_types: dict[str, str], exprs: dict[str, str]
) -> DataFrame:
    return df.select(
        *(
            expr(exprs.get(name, "NULL")).cast(dtype).alias(name)
            for name, dtype in column_types.items()
        )
    )


def generate_plays(spark: SparkSession, count: int, **overrides: str) -> DataFrame:
    """Generate one play per second across 50 songs and 100 users. `overrides` maps columns to SQL expressions over `id`."""
    defaults = {
        "page": "'NextSong'",
        "artist": "concat('Artist ', pmod(hash(id), 50))",
        "song": "concat('Song ', pmod(hash(id), 50))",
        "userid": "id % 100",
        "sessionid": "id % 100",
        "ts": f"{NOON_MS} + 1000 * id",
        "level": "'free'",
        "location": "'Town'",
        "useragent": "'Player'",
        "log_date": "date '2024-12-01'",
    }
    return _select_typed_columns(
        spark.range(count, numPartitions=4),
        {**STAGING_EVENTS.columns, "log_date": "date"},
        defaults | overrides,
    )


def catalog(spark: SparkSession, **overrides: str) -> DataFrame:
    defaults = {
        "artist_name": "concat('Artist ', id)",
        "title": "concat('Song ', id)",
        "song_id": "concat('S', id)",
        "artist_id": "concat('A', id)",
    }
    return _select_typed_columns(
        spark.range(50, numPartitions=1),
        dict(STAGING_SONGS.columns),
        defaults | overrides,
    )
