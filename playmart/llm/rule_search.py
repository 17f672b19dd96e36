"""FP-growth with confidence-based pruning of itemsets that cannot become rules.

FP-growth prunes only by support, so it would enumerate all 2 ** 30 subsets of thirty harmless tracking keys. For baskets
that long, the first levels of the search are run here as joins. A branch consists of the baskets that contain an item
prefix, `head`, each with its remaining items, `tail`. Any extension of the head matches the good baskets that contain
all remaining candidate items, and no more bad baskets than the head does. This gives an upper bound on confidence, and
branches whose bound is below the minimum are pruned (Bayardo, Agrawal and Gunopulos, "Constraint-based rule mining in
large, dense databases", ICDE 1999).

Pruning is lossless. The search is still exponential when many long itemsets are close to the minimum confidence.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
)

from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.session import materialize, get_shuffle_partitions

# A branch is expanded as long as its tails may contain a frequent itemset with more items than this.
NARROW_ITEMS = 12


def find_candidate_rules(
    baskets: DataFrame, min_support_count: float, min_confidence: float
) -> DataFrame:
    """Return distinct candidate itemsets as `items`, including every minimal rule (no proper subset is a rule).

    `baskets` has `items`, numbered in ascending order of frequency, and each basket's total count `seen` and bad count
    `bad`. An itemset is a rule if it occurs in at least `min_support_count` bad baskets, and these make up at least
    `min_confidence` of all baskets that contain it.
    """
    root = baskets.selectExpr(
        "cast(array() AS array<long>) AS head",
        "sort_array(items) AS tail",
        "seen",
        "bad",
    )
    branches = _merged(root)
    narrow_branches = []
    rules = []
    while True:
        long_tail_support = (
            branches.filter(size("tail") > NARROW_ITEMS)
            .groupBy("head")
            .agg(F.sum("bad").alias("bad"))
        )
        wide_heads = materialize(
            long_tail_support.filter(col("bad") >= min_support_count).select("head")
        )
        narrow_branches.append(lookup_join(branches, wide_heads, ["head"], "left_anti"))
        if wide_heads.isEmpty():
            return union_all(
                [
                    _mine_frequent_itemsets(
                        union_all(narrow_branches), min_support_count
                    ),
                    *rules,
                ]
            )
        new_rules, branches = _expand_branches(
            lookup_join(branches, wide_heads, ["head"], "left_semi"),
            min_support_count,
            min_confidence,
        )
        rules.append(new_rules)


def _merged(branches: DataFrame) -> DataFrame:
    totals = branches.groupBy("head", "tail").agg(
        F.sum("seen").alias("seen"), F.sum("bad").alias("bad")
    )
    return materialize(totals.withColumn("basket", monotonically_increasing_id()))


def _expand_branches(
    branches: DataFrame, min_support_count: float, min_confidence: float
) -> tuple[DataFrame, DataFrame]:
    """Extend each head by one item. Return the `items` that now form a rule, and the branches that survive pruning."""
    postings = branches.select(
        "head", "basket", "seen", "bad", explode("tail").alias("item")
    )
    is_confident = (F.sum("bad") / F.sum("seen") >= min_confidence).alias("confident")
    item_stats = postings.groupBy("head", "item").agg(
        F.sum("bad").alias("support"), is_confident
    )
    frequent_items = materialize(item_stats.filter(col("support") >= min_support_count))

    num_later_items = (
        row_number().over(Window.partitionBy("head").orderBy(desc("item"))) - 1
    )
    candidate_items = frequent_items.filter("NOT confident").select(
        "head", "item", num_later_items.alias("later")
    )
    trimmed = (
        lookup_join(postings, candidate_items, ["head", "item"])
        .groupBy("head", "basket", "seen", "bad")
        .agg(sort_array(collect_list(struct("item", "later"))).alias("tail"))
    )
    extended = trimmed.select(
        "*", posexplode("tail").alias("place", "next")
    ).selectExpr(
        "array_append(head, cast(next.item AS long)) AS head",
        "slice(tail.item, place + 2, size(tail)) AS tail",
        "next.later",
        "seen",
        "bad",
    )
    children = materialize(extended.filter("size(tail) > 0"))
    min_good_count = F.sum(
        when(size("tail") == col("later"), col("seen") - col("bad")).otherwise(0)
    )
    bounds = children.groupBy("head").agg(
        F.sum("bad").alias("bad"), min_good_count.alias("good")
    )
    viable_heads = bounds.filter(
        (col("bad") >= min_support_count)
        & (expr("try_divide(bad, bad + good)") >= min_confidence)
    )
    rules = frequent_items.filter("confident").selectExpr(
        "array_append(head, cast(item AS long)) AS items"
    )
    return rules, _merged(
        lookup_join(
            children, materialize(viable_heads.select("head")), ["head"], "left_semi"
        )
    )


def _mine_frequent_itemsets(branches: DataFrame, min_support_count: float) -> DataFrame:
    """Combine each head with each frequent itemset of its tails. Items are prefixed by head, so one run mines all branches."""
    prefixed_items = expr(
        "transform(tail, item -> array_join(array_append(head, cast(item AS long)), ' '))"
    )
    # Cap the copies of a basket at the minimum support count, since more cannot make another itemset frequent.
    copies = sequence(lit(1), least("bad", lit(math.ceil(min_support_count))))
    transactions = materialize(
        branches.filter("bad > 0")
        .select(prefixed_items.alias("items"), explode(copies))
        .select("items")
    )
    # Subtract 0.5 so that rounding cannot drop an itemset with exactly the minimum support count.
    min_support = min(1.0, (min_support_count - 0.5) / max(transactions.count(), 1))
    model = FPGrowth(
        minSupport=min_support,
        numPartitions=get_shuffle_partitions(branches.sparkSession),
    ).fit(transactions)
    items = array_distinct(split(array_join("items", " "), " ").cast("array<long>"))
    return model.freqItemsets.select(sort_array(items).alias("items"))
