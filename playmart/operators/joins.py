"""Joins that handle data skew, where a single key may account for a large share of the rows."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from playmart.session import materialize, get_shuffle_partitions

NUM_SALTS = 4
BLOCK_MEMBERS = 256
ROWS_PER_SALT = 128


def broadcast_limit(spark: SparkSession) -> int:
    """The session's spark.sql.autoBroadcastJoinThreshold in bytes; negative if nothing may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast limit."""
    return estimate_size_bytes(df) <= broadcast_limit(df.sparkSession)


def is_distributed_by(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether `df` is already hash-partitioned by exactly these columns, as a bucketed table is."""
    return sorted(get_distribution(df)[0]) == sorted(keys)


def get_distribution(df: DataFrame) -> tuple[list[str], int]:
    """Return the hash partitioning columns and partition count of `df`, or ([], 0) if it is not hash-partitioned."""
    partitioning = df._jdf.queryExecution().sparkPlan().outputPartitioning().toString()
    hash_match = re.fullmatch(
        r"hashpartitioning\(((?:\w+#\w+, )+)([0-9]+)\)", partitioning
    )
    return (
        (re.findall(r"(\w+)#", hash_match[1]), int(hash_match[2]))
        if hash_match
        else ([], 0)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("*",),
    heat_from: DataFrame | None = None,
) -> DataFrame:
    """Join a large `df` to a much smaller `lookup_df` without sending all rows of a hot key to one task.

    A lookup within the broadcast limit is broadcast. A larger one uses a salted join. Salting splits hot keys up front
    and forces a new shuffle on both sides, the only plan shape in which adaptive query execution splits them further.
    Given `heat_from`, a table with the same keys that is cheap to read, only hot keys are salted; see `skew_join`.
    A large lookup that is bucketed by the join keys is not shuffled; see `colocated_join`.

    The salt is a hash of the `spread_by` columns and the partition id, which separates even identical rows. It does not
    depend on row order, so a task retried after an executor loss sends every row to the same partition as before.
    """
    _validate_join_type(how)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    if is_distributed_by(lookup_df, on):
        return colocated_join(df, lookup_df, on, how, heat_from, spread_by)
    if heat_from is not None:
        return skew_join(df, lookup_df, on, how, heat_from, spread_by)
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(*spread_by, spark_partition_id()), lit(NUM_SALTS))
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    heat_from: DataFrame | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join `df` to a `lookup_df` that is too large to replicate, salting only the keys detected as hot.

    With N shuffle partitions, at most N keys can exceed one partition's share of the rows, so the top N are broadcast
    with their salt counts. Counting scans `df` again, or `heat_from` if that has the same keys and is cheaper. The salt
    is computed as in `lookup_join`. Rows with a null key never match, so they can take any salt.
    """
    _validate_join_type(how)
    keys = list(on)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_keys_df = broadcast(
        _find_hot_keys(df if heat_from is None else heat_from, keys)
    )
    num_salts = coalesce("_salts", lit(1))
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    salt_range = when(has_null_key, NUM_SALTS * num_partitions).otherwise(num_salts)
    salt = pmod(F.hash(*(spread_by or df.columns), spark_partition_id()), salt_range)
    salted_df = (
        df.join(hot_keys_df, keys, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(
        replicated_df.drop("_salts").hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def colocated_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    heat_from: DataFrame | None = None,
    spread_by: Sequence[str] = ("*",),
) -> DataFrame:
    """Join `df` to a `lookup_df` that is bucketed by the join keys, without shuffling the lookup.

    `df` is shuffled to match the buckets unless it is already co-partitioned. A hot key would overload its bucket, so
    the lookup rows for hot keys are materialized separately and joined with `lookup_join`.
    """
    _validate_join_type(how)
    keys = list(on)
    hot_keys_df = materialize(
        _find_hot_keys(df if heat_from is None else heat_from, keys).select(*keys)
    )
    if hot_keys_df.isEmpty():
        return df.join(lookup_df.hint("merge"), keys, how)
    non_skewed_df, skewed_df = (
        df.join(broadcast(hot_keys_df), keys, join_type)
        for join_type in ("left_anti", "left_semi")
    )
    hot_lookup_df = materialize(
        lookup_df.join(broadcast(hot_keys_df), keys, "left_semi")
    )
    skewed_joined_df = lookup_join(
        skewed_df, hot_lookup_df, keys, how, spread_by, heat_from=skewed_df
    )
    return non_skewed_df.join(lookup_df.hint("merge"), keys, how).unionByName(
        skewed_joined_df
    )


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the most frequent keys with their salt counts (`_salts`), limited to the number of shuffle partitions."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    counts_df = (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > ROWS_PER_SALT)
    )
    num_salts = (
        least(ceil(col("_rows") / ROWS_PER_SALT), lit(NUM_SALTS * num_partitions))
        .cast("int")
        .alias("_salts")
    )
    return (
        counts_df.orderBy(desc("_rows"), *keys)
        .limit(num_partitions)
        .select(*keys, num_salts)
    )


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the lookup's rows once per salt")


def shuffle_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join without broadcasting. Use for exploded inputs, whose size Spark estimates from before the explode."""
    return left.join(right.hint("merge"), list(on))


def get_distinct_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that are not in `existing_df`, using null-safe equality.

    This uses one aggregation rather than an anti-join, so both sides are partially deduplicated before a single shuffle.
    """
    combined_df = df.withColumn("_known", lit(False)).unionByName(
        existing_df.select(*df.columns, lit(True).alias("_known"))
    )
    return (
        combined_df.groupBy(*df.columns)
        .agg(bool_or("_known").alias("_known"))
        .filter(~col("_known"))
        .drop("_known")
    )


def generate_candidate_pairs(
    postings_df: DataFrame, token_col: str, member_col: str, length: str
) -> DataFrame:
    """Generate candidate member pairs `a` < `b` from an inverted index, once per shared token.

    `length` names the column holding each token's posting list size. Long lists are split into blocks to distribute
    the work across tasks.
    """
    num_blocks = ceil(col(length) / BLOCK_MEMBERS).cast("int")
    left = postings_df.select(
        token_col,
        pmod(F.hash(member_col), num_blocks).alias("_block"),
        col(member_col).alias("a"),
    )
    block_ids = explode(sequence(lit(0), num_blocks - 1))
    right = postings_df.select(
        token_col, block_ids.alias("_block"), col(member_col).alias("b")
    )
    repartitioned_df = left.repartition(
        get_shuffle_partitions(postings_df.sparkSession), token_col, "_block"
    )
    joined_df = shuffle_join(repartitioned_df, right, [token_col, "_block"])
    return joined_df.filter(col("a") < col("b")).select("a", "b")
