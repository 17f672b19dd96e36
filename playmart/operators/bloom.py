"""Semi-joins that use a Bloom filter on the join keys to drop nearly all unmatched rows before the shuffle."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from playmart.operators.joins import fits_broadcast, lookup_join
from playmart.session import materialize

# Split-block Bloom filter: a key sets one bit in each word of one block, so a probe takes a single lookup. The false
# positive rate is about 0.1%, and only rises once the keys outgrow the maximum filter size.
WORD_COLUMNS = [f"_word{word_index}" for word_index in range(8)]
BLOCK_BYTES = 8 * len(WORD_COLUMNS)
BYTES_PER_KEY = 2
MAX_FILTER_BYTES = 128 << 20


def semi_join(
    df: DataFrame, keys_df: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows of `df` that match a row of `keys_df` on all of its columns. Nulls never match.

    Keys within the broadcast limit are broadcast. Otherwise only their Bloom filter is, and the rows that pass it go
    through an exact join with hot keys salted. In that case `df` is read twice, so it should be a plain scan.
    """
    join_keys = keys_df.columns
    distinct_keys_df = keys_df.select(
        *(
            col(name).try_cast(df.schema[name].dataType).alias(name)
            for name in join_keys
        )
    ).distinct()
    if not fits_broadcast(distinct_keys_df):
        distinct_keys_df = materialize(distinct_keys_df)
    if not fits_broadcast(distinct_keys_df):
        df = apply_bloom_filter(df, distinct_keys_df, max_filter_bytes)
    return lookup_join(
        df, distinct_keys_df, join_keys, "left_semi", spread_by=join_keys, heat_from=df
    ).select(*df.columns)


def approx_semi_join(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose `key` is in the materialized, single-column `keys_df`, plus a few false positives.

    Use this when extra keys are harmless as long as all their rows are included. `df` is never shuffled, however many
    keys match.
    """
    keyed_df = df.withColumn("_key", key)
    lookup_df = keys_df.toDF("_key")
    if fits_broadcast(lookup_df):
        return keyed_df.join(broadcast(lookup_df), "_key", "left_semi").drop("_key")
    return apply_bloom_filter(keyed_df, lookup_df).drop("_key")


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows whose key is in the materialized `keys_df`, plus a few false positives, without shuffling `df`.

    Key types must match on both sides. The filter is a table of blocks, built by an aggregation and broadcast. Its
    bit array takes at most `max_filter_bytes`.
    """
    return (
        _probe_bloom_filter(df, keys_df, max_filter_bytes)
        .filter("_passes")
        .select(*df.columns)
    )


def split(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows that `apply_bloom_filter` keeps and the rest.

    Rows with equal keys end up on the same side, and `df` is not shuffled.
    """
    probed_df = _probe_bloom_filter(df, keys_df, MAX_FILTER_BYTES)
    passed_df, failed_df = (
        probed_df.filter(col("_passes") == passes).select(*df.columns)
        for passes in (True, False)
    )
    return passed_df, failed_df


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` with no match in the materialized `keys_df`. Key types must match; both are read twice.

    Rows rejected by the Bloom filter cannot match, so they skip the shuffle. `df` must not be heavily skewed by key.
    """
    if fits_broadcast(keys_df):
        return df.join(broadcast(keys_df), keys_df.columns, "left_anti").select(
            *df.columns
        )
    candidates_df, unmatched_df = split(df, keys_df)
    return unmatched_df.unionByName(
        candidates_df.join(keys_df, keys_df.columns, "left_anti")
    )


def _probe_bloom_filter(
    df: DataFrame, keys_df: DataFrame, max_filter_bytes: int
) -> DataFrame:
    num_blocks = max(
        1, min(keys_df.count() * BYTES_PER_KEY, max_filter_bytes) // BLOCK_BYTES
    )
    key_hash = xxhash64(*keys_df.columns)
    hash_columns = {
        "_block": pmod(key_hash, lit(num_blocks)),
        "_bits": xxhash64(key_hash),
    }
    word_aggs = (
        bit_or(_get_bit_mask(index)).alias(word)
        for index, word in enumerate(WORD_COLUMNS)
    )
    bloom_df = keys_df.withColumns(hash_columns).groupBy("_block").agg(*word_aggs)
    all_bits_set = reduce(
        operator.and_,
        (
            col(word).bitwiseAND(_get_bit_mask(index)) != 0
            for index, word in enumerate(WORD_COLUMNS)
        ),
    )
    joined_df = df.withColumns(hash_columns).join(broadcast(bloom_df), "_block", "left")
    return joined_df.withColumn("_passes", coalesce(all_bits_set, lit(False)))


def _get_bit_mask(word_index: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftright(_bits, {6 * word_index}) & 63))")
