"""Join to a large lookup table and deduplicate the result in one shuffle instead of two."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, inline, struct, xxhash64

from playmart.operators.bloom import apply_bloom_filter, split
from playmart.operators.frames import union_all
from playmart.operators.joins import (
    get_distribution,
    estimate_size_bytes,
    fits_broadcast,
    is_distributed_by,
    lookup_join,
)
from playmart.session import materialize

# Maximum number of rows per key to aggregate with collect_set.
MAX_GATHERED_ROWS = 20_000
# Maximum stored size of a lookup bucket that a task holds in memory.
MAX_IN_MEMORY_SLICE_BYTES = 32 << 20


def distinct_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], heat_from: DataFrame
) -> DataFrame:
    """Return the distinct rows of the inner join of `df` and `lookup_df`, without the join keys. Key types must match.

    Rows are shuffled as one set per key and task, so long keys are sent once and duplicates are removed map-side. The
    merged sets join the lookup without another shuffle and yield distinct results. Two kinds of key fall back to
    joining first and deduplicating afterwards: keys with too many rows for a set, and keys that map to the same lookup
    values as another key.

    Hashes only select the join path; keys and values are always compared in full. Both inputs are read several times,
    so they should be plain scans. `heat_from` has the same keys as `df` and may be cheaper to read.
    """
    keys = list(on)
    left_columns, lookup_columns = (
        [name for name in side.columns if name not in keys] for side in (df, lookup_df)
    )
    key_hash = xxhash64(*keys).alias("_key")
    counts_df = heat_from.groupBy(key_hash).count()
    hot_keys_df = materialize(
        counts_df.filter(col("count") > MAX_GATHERED_ROWS).select("_key")
    )

    remaining_df = df.withColumn("_key", key_hash)
    fallback_results = []
    for fallback_keys_df in (
        hot_keys_df,
        _find_keys_with_shared_values(lookup_df, keys, lookup_columns),
    ):
        if not fallback_keys_df.isEmpty():
            fallback_df, remaining_df = _split_by_hashes(remaining_df, fallback_keys_df)
            fallback_lookup_df = materialize(
                apply_bloom_filter(
                    lookup_df.withColumn("_key", key_hash), fallback_keys_df
                )
                .drop("_key")
                .distinct()
            )
            fallback_df = fallback_df.drop("_key")
            fallback_results.append(
                lookup_join(
                    fallback_df, fallback_lookup_df, keys, heat_from=fallback_df
                ).select(*left_columns, *lookup_columns)
            )

    grouped_df = remaining_df.groupBy(*keys).agg(
        collect_set(struct(*left_columns)).alias("_rows")
    )
    join_hint = "merge"
    if is_distributed_by(lookup_df, keys):
        # Match the lookup's bucketing, or Spark would shuffle the lookup whenever the grouped side has more partitions.
        bucket_columns, num_buckets = get_distribution(lookup_df)
        grouped_df = grouped_df.repartition(num_buckets, *bucket_columns)
        # The bucket count does not grow with the data, so the sort in a sort-merge join would eventually spill.
        if estimate_size_bytes(lookup_df) <= num_buckets * MAX_IN_MEMORY_SLICE_BYTES:
            join_hint = "shuffle_hash"
    else:
        # Repartition by the join keys so that deduplicating the lookup needs no extra shuffle.
        lookup_df = lookup_df.repartition(*keys)
    matched_df = grouped_df.join(lookup_df.distinct().hint(join_hint), keys).select(
        inline("_rows"), *lookup_columns
    )
    return (
        matched_df.unionByName(union_all(fallback_results).distinct())
        if fallback_results
        else matched_df
    )


def _split_by_hashes(
    df: DataFrame, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Like `split`, but broadcast `hashes_df` when it is small, so that Spark can filter rows as they are scanned."""
    if not fits_broadcast(hashes_df):
        return split(df, hashes_df)
    matched_df, unmatched_df = (
        df.join(broadcast(hashes_df), "_key", join_type)
        for join_type in ("left_semi", "left_anti")
    )
    return matched_df, unmatched_df


def _find_keys_with_shared_values(
    lookup_df: DataFrame, keys: list[str], values: list[str]
) -> DataFrame:
    """Return the hashes of all keys that share their `values` with another key, plus a few false positives."""
    hashed_df = lookup_df.select(*keys, xxhash64(*values).alias("_values"))
    key_struct = struct(*keys)
    flagged_df = hashed_df.groupBy("_values").agg(
        (F.min(key_struct) != F.max(key_struct)).alias("_shared")
    )
    shared_values_df = materialize(flagged_df.filter("_shared").select("_values"))
    return materialize(
        apply_bloom_filter(hashed_df, shared_values_df)
        .select(xxhash64(*keys).alias("_key"))
        .distinct()
    )
