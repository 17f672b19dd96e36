"""Diff two builds of the star schema by key to show the effect of new data or a changed transform."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from playmart.operators.bloom import semi_join
from playmart.operators.codes import Codebook
from playmart.operators.frames import union_all
from playmart.schemas import SONGPLAYS, STAR_TABLES
from playmart.session import materialize
from playmart.sources.storage import StoragePath
from playmart.sources.warehouse import Warehouse

# Surrogate ids differ between builds, so facts are matched on their natural key.
FACT_KEY = ("start_time", "user_id", "session_id")
KEY_COLUMNS = (*FACT_KEY, "song_id", "artist_id")
CLIENT_COLUMNS = ("location", "user_agent")
DIFF_COLUMNS = ("change", "rows_old", "rows_new", "changed_columns")


def diff_warehouses(
    spark: SparkSession, old_location: str, new_location: str
) -> DataFrame:
    """Run `diff_rows` on each star table of two warehouses, read-only. Columns not in a table's key are null."""
    for location in (old_location, new_location):
        if not StoragePath(spark, location).exists():
            raise FileNotFoundError(f"There is no warehouse at {location}")
    warehouses = [Warehouse(spark, old_location), Warehouse(spark, new_location)]
    diffs = []
    for table in STAR_TABLES:
        key = FACT_KEY if table == SONGPLAYS else (table.key,)
        old_df, new_df = (
            warehouse.read(table).drop(SONGPLAYS.key) for warehouse in warehouses
        )
        null_columns = {
            name: lit(None).cast(SONGPLAYS.columns[name])
            for name in KEY_COLUMNS
            if name not in key
        }
        diff_df = diff_rows(
            old_df, new_df, key, CLIENT_COLUMNS if table == SONGPLAYS else ()
        ).withColumns(null_columns)
        diffs.append(
            diff_df.select(
                lit(table.name).alias("table_name"), *KEY_COLUMNS, *DIFF_COLUMNS
            )
        )
    return union_all(diffs)


def diff_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    encode_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each `key` value whose rows differ, counting duplicates, labeled 'added', 'removed' or 'changed'.

    The key need not be unique. Nulls compare equal, as do NaNs and signed zeros. For a changed key, `changed_columns`
    lists the columns whose sets of values differ; it is empty if values were only duplicated or recombined.
    `encode_columns` are long, low-cardinality string columns, which are dictionary-encoded for the shuffle.
    """
    value_columns = [name for name in old_df.columns if name not in key]
    combined = union_all(
        df.select(struct(*key).alias("_key"), *value_columns, lit(is_new).alias("_new"))
        for df, is_new in ((old_df, False), (new_df, True))
    )
    count_aggs = {"rows_old": count_if(~col("_new")), "rows_new": count_if("_new")}
    encoded = (
        Codebook.of(new_df, encode_columns).shorten(combined, encode_columns)
        if encode_columns
        else combined
    )
    row_counts = encoded.groupBy(*encoded.drop("_new").columns).agg(
        *(agg.alias(name) for name, agg in count_aggs.items())
    )
    key_counts = row_counts.groupBy("_key").agg(
        *(F.sum(name).alias(name) for name in count_aggs),
        expr("bool_or(rows_old <> rows_new) AS differs"),
    )
    change_type = expr(
        "CASE WHEN rows_old = 0 THEN 'added' WHEN rows_new = 0 THEN 'removed' ELSE 'changed' END"
    )
    diff_keys = materialize(
        key_counts.filter("differs").withColumn("change", change_type)
    )
    is_changed = col("change") == "changed"
    column_diffs = _changed_columns(
        semi_join(combined, diff_keys.filter(is_changed).select("_key")), value_columns
    )
    changed_names = when(is_changed, coalesce("changed_columns", lit("")))
    return (
        diff_keys.join(column_diffs, "_key", "left")
        .withColumn("changed_columns", changed_names)
        .select("_key.*", *DIFF_COLUMNS)
    )


def _changed_columns(combined: DataFrame, value_columns: list[str]) -> DataFrame:
    """Return, per key, the columns with a value on only one side, without collecting a key's values in one place."""
    cells = combined.withColumn(
        "_column", explode(lit(value_columns).cast("array<string>"))
    ).withColumns(
        {name: when(col("_column") == name, col(name)) for name in value_columns}
    )
    distinct_cells = cells.groupBy("_key", "_column", *value_columns).agg(
        (F.min("_new") == F.max("_new")).alias("_one_sided")
    )
    column_names = array_join(sort_array(collect_set("_column")), ",")
    return (
        distinct_cells.filter("_one_sided")
        .groupBy("_key")
        .agg(column_names.alias("changed_columns"))
    )
