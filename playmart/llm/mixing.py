"""Mix sources to target weights using hash thresholds, without sorting documents.

Each document is assigned a deterministic hash of its id. A source is repeated for as many full epochs as its target
allows, and the remainder is filled with the documents whose hash is below a threshold. The threshold is found from a
histogram of sizes over hash buckets, refining only the boundary bucket. All budgets use the same hash, so a smaller mix
is always a subset of a larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from playmart.llm.words import WORD_PATTERN
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.session import materialize

HASH_BITS = 60
BITS_PER_LEVEL = 10
PLAN_KEY = ["source_key", "budget"]


def count_document_words(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source` and `size`, the word count of its full text (0 for null text)."""
    size = regexp_count(
        coalesce(col("text").cast("string"), lit("")), lit(WORD_PATTERN)
    ).cast("long")
    return documents.select("doc_id", col("source").cast("string"), size.alias("size"))


def assign_round_robin_weights(
    doc_sizes: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weights`, ordering sources by code point with nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight = lit(list(weights))[source_index % len(weights)]
    return doc_sizes.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute `source_size`, `target`, full `epochs` and the partial-epoch hash `threshold` per source and `budget`.

    `doc_sizes` has `doc_id`, `source` and `size` and is scanned several times. A budget is a multiple of the total
    size, split across sources by `weight`. Each target is capped at `max_repeats` times the source size, and the excess
    is redistributed to the other sources. Documents are never split, so a source misses its target by at most half a
    document.

    A null source is treated like any other, and a source without a positive weight gets a target of 0. Rows with
    duplicate ids each count toward the size and are sampled together, as are rows with a null id. Empty input produces
    an empty plan.
    """
    hashed_docs = doc_sizes.select(
        _null_safe_source_key(col("source")),
        "size",
        _sampling_hash(col("doc_id"), lit(seed)).alias("point"),
    )
    targets = materialize(_allocate_targets(hashed_docs, weights, budgets, max_repeats))
    remainder = greatest(col("target") - col("epochs") * col("source_size"), lit(0.0))
    pending = targets.select(*PLAN_KEY, remainder.alias("rest"))
    threshold_dfs = []
    candidates = hashed_docs.filter("size > 0").withColumn(
        "budget", _explode_budgets(budgets)
    )
    for shift in range(HASH_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        boundaries = materialize(_find_boundary_buckets(candidates, pending, shift))
        threshold = col("first") + (2 * col("rest") >= col("size")).cast("long")
        threshold_dfs.append(
            boundaries.filter("first = last").select(
                *PLAN_KEY, threshold.alias("threshold")
            )
        )
        unresolved = boundaries.filter("first < last")
        if unresolved.isEmpty():
            break
        with_bounds = lookup_join(
            candidates, unresolved.select(*PLAN_KEY, "first", "last"), PLAN_KEY
        )
        candidates = materialize(
            with_bounds.filter("point BETWEEN first AND last").drop("first", "last")
        )
        pending = unresolved.select(*PLAN_KEY, "rest")
    plan = targets.join(union_all(threshold_dfs), PLAN_KEY, "left").fillna(
        {"threshold": 0}
    )
    return materialize(plan.withColumn("seed", lit(seed)))


def apply_mix(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each input row as a `row` struct, once per `budget`, with `source_size`, `target` and its `copies`."""
    keyed = df.select(
        struct(df["*"]).alias("row"), _null_safe_source_key(col("source"))
    )
    joined = lookup_join(keyed, plan, ["source_key"], spread_by=["row.doc_id"])
    copies = col("epochs") + (
        _sampling_hash(col("row.doc_id"), col("seed")) < col("threshold")
    ).cast("long")
    return joined.select(
        "row", "budget", "source_size", "target", copies.alias("copies")
    )


def _null_safe_source_key(source: Column) -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("+"), source.cast("string")), lit("-")).alias(
        "source_key"
    )


def _sampling_hash(doc_id: Column, seed: Column) -> Column:
    return shiftrightunsigned(xxhash64(doc_id, seed), 64 - HASH_BITS)


def _explode_budgets(budgets: Sequence[float]) -> Column:
    return explode(lit(sorted({float(budget) for budget in budgets})))


def _allocate_targets(
    hashed_docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_repeats: int,
) -> DataFrame:
    """Allocate targets by water-filling: each source gets its weight times a common level, up to its cap."""
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_null_safe_source_key(col("source")))
        .agg(F.max("weight").alias("weight"))
    )
    source_sizes = hashed_docs.groupBy("source_key").agg(
        coalesce(F.sum("size"), lit(0)).alias("source_size")
    )
    sources = source_sizes.join(source_weights, "source_key", "left").withColumn(
        "budget", _explode_budgets(budgets)
    )
    weight = col("weight").cast("double")
    cap = col("source_size").cast("double") * max_repeats
    budget_window = Window.partitionBy("budget")
    cap_window = budget_window.orderBy((cap / weight).asc_nulls_last(), "source_key")
    capped_size = coalesce(
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, -1)), lit(0.0)
    )
    uncapped_weight = (
        F.sum(weight).over(budget_window) - F.sum(weight).over(cap_window) + weight
    )
    # Candidate level if only the preceding sources are capped. A wrong capped set gives a lower level, so take the max.
    candidate_levels = sources.withColumn(
        "level",
        (col("budget") * F.sum("source_size").over(budget_window) - capped_size)
        / uncapped_weight,
    )
    target = least(cap, coalesce(weight * F.max("level").over(budget_window), lit(0.0)))
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    return candidate_levels.select(
        *PLAN_KEY, "source_size", target.alias("target")
    ).withColumn("epochs", epochs)


def _find_boundary_buckets(
    candidates: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """Find the bucket where the cumulative size exceeds each pending `rest`, and the remainder within that bucket."""
    histogram = candidates.groupBy(
        *PLAN_KEY, shiftright("point", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        F.min("point").alias("first"),
        F.max("point").alias("last"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy(*PLAN_KEY).orderBy("bucket")
    ) - col("size")
    remainders = histogram.join(pending, PLAN_KEY).withColumn(
        "rest", col("rest") - preceding_size
    )
    return remainders.filter("rest >= 0 AND rest < size")
