"""Score texts with a probabilistic suffix tree, a variable-order Markov language model.

Each node is a context, and its parent is the same context without the first word. The root uses add-one smoothing.
Every other node predicts its frequent successors from their discounted counts and backs off to its parent to distribute
the remaining probability mass. A context survives pruning if its divergence from its parent outweighs the description
length of its parameters, or if it is a suffix of a longer retained context. Each token is predicted from the longest
retained context that precedes it.

The tree is stored as DataFrames that grow with the corpus. Each text block fetches only the nodes that occur in it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    log,
    substring_index,
)

from playmart.llm.pair_tiles import unpacked
from playmart.llm.phrase_counts import (
    PhraseCounts,
    Phrases,
    count_phrases,
    join_subphrases,
)
from playmart.operators.frames import union_all
from playmart.session import materialize

# End-of-text token. Words are lowercased, so none can collide with it.
END = "END"

SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "trained_on": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
        "mean_depth": pa.float64(),
    }
)


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree and its input texts. `nodes[n - 1]` holds the retained contexts of n words."""

    phrases: PhraseCounts
    nodes: list[DataFrame]
    train_tokens: int
    discount: float

    def contexts(self) -> DataFrame:
        """Return each retained `context` with its `count`, `divergence` in nats and `backoff` weight to its parent."""
        return union_all(self.nodes).select("context", "count", "divergence", "backoff")

    def scores(self) -> DataFrame:
        """Return the log10 probability of every text, whether or not it was used for training.

        `score` uses the full tree and `base_score` uses only the root. `n_known` is how many of the text's `n_tokens`
        occur in the training data, and `mean_depth` is the average length of the contexts that predicted its tokens.
        """
        root_mass = self.train_tokens + self.phrases.distinct_words + 1
        discount = self.discount

        def score_block(block: dict, levels: Iterator[Phrases]) -> pa.Table:
            context = next(levels)
            is_known = context.counts > 0
            base_log_prob = np.log10((context.counts + 1) / root_mass)
            log_prob = base_log_prob.copy()
            depth = np.zeros(len(base_log_prob), np.int64)
            for phrase in levels:
                # No context ends in END, so predictions never cross a text boundary.
                positions = np.flatnonzero(context.marks)
                depth[positions + 1] += 1
                log_prob[positions + 1] += np.log10(context.marks[positions])
                positions = positions[phrase.counts[positions + 1] > 0]
                log_prob[positions + 1] = np.log10(
                    (phrase.counts[positions + 1] - discount)
                    / context.counts[positions]
                )
                context = phrase
            [lengths] = unpacked(block["lengths"])
            starts = np.cumsum(lengths) - lengths
            *sums, depth_sums = (
                np.add.reduceat(values, starts)
                for values in (is_known * 1, base_log_prob, log_prob, depth)
            )
            trained_on = np.full(len(lengths), block["counted"])
            return pa.table(
                [block["doc_ids"], trained_on, lengths, *sums, depth_sums / lengths],
                schema=SCORES_SCHEMA,
            )

        backoffs = [
            nodes.selectExpr("id", "shard", "backoff AS mark") for nodes in self.nodes
        ]
        return union_all(
            map(
                materialize,
                self.phrases.map_blocks(score_block, SCORES_SCHEMA, backoffs),
            )
        )


def fit_suffix_tree(
    documents: DataFrame,
    is_training: Column,
    max_depth: int = 3,
    min_count: int = 10,
    discount: float = 0.5,
) -> SuffixTree:
    """Fit a tree with contexts of up to `max_depth` words on the `text` of the rows where `is_training` is true.

    Text is split on ASCII whitespace, A-Z is lowercased, and one END token is appended. A context predicts a token
    from its own counts if the token follows it at least `min_count` times.

    Null text is treated as empty and yields only END. Every row is counted and scored independently, even if it is very
    long, is a duplicate or has a null `doc_id`. Rows where `is_training` is null are excluded from training. With no
    training rows, every token is unknown and has probability 1. Empty input produces no scores.
    """
    if max_depth < 1 or not 0 < discount < 1:
        raise ValueError(
            "The depth must be at least 1, and the discount between 0 and 1"
        )
    texts = documents.select(
        col("doc_id").cast("long"),
        lit("").alias("group"),
        coalesce(is_training, lit(False)).alias("counted"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    phrases = count_phrases(texts, max_depth + 1, min_count, end=END, locate=True)
    train_tokens = (
        phrases.blocks.filter("counted").agg(F.sum("n_words")).first()[0] or 0
    )
    common_columns = ["id", "count", "prefix", "word", "shard"]
    root_prob = (col("count") + 1) / (train_tokens + phrases.distinct_words + 1)
    lower_order = phrases.levels[0].select(
        *common_columns, lit(0).alias("suffix"), "text", root_prob.alias("probability")
    )
    evaluated_levels = []
    for level in phrases.levels[1:]:
        predictions = join_subphrases(level, lower_order).select(
            *common_columns,
            "suffix",
            concat("head.text", lit(" "), substring_index("tail.text", " ", -1)).alias(
                "text"
            ),
            ((col("count") - discount) / col("head.count")).alias("probability"),
            col("tail.probability").alias("inherited"),
        )
        predictions = materialize(predictions)
        evaluated_levels.append(_evaluate_contexts(lower_order, predictions))
        lower_order = predictions
    return SuffixTree(
        phrases, _prune_contexts(evaluated_levels), train_tokens, discount
    )


def _evaluate_contexts(contexts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the contexts with a count-based prediction, flagging in `pays` those that pass the MDL criterion.

    A context passes if the description length it saves on the training tokens, relative to its parent, is at least the
    cost of encoding its probabilities at the precision that its count supports.
    """
    prob = col("probability")
    parent_prob = col("inherited")
    successor_stats = predictions.groupBy(col("prefix").alias("id")).agg(
        count("*").alias("successors"),
        F.sum(prob * log(prob / parent_prob)).alias("gain"),
        (1 - F.sum(prob)).alias("rest"),
        ((1 - F.sum(prob)) / (1 - F.sum(parent_prob))).alias("backoff"),
    )
    context_stats = contexts.join(successor_stats, "id").withColumn(
        "divergence", col("gain") + col("rest") * log("backoff")
    )
    passes_mdl = (
        col("count") * col("divergence") >= col("successors") * log("count") / 2
    )
    return context_stats.select(
        "id",
        "shard",
        "suffix",
        col("text").alias("context"),
        "count",
        "divergence",
        "backoff",
        passes_mdl.alias("pays"),
    )


def _prune_contexts(evaluated_levels: list[DataFrame]) -> list[DataFrame]:
    """Prune the tree bottom-up, retaining the contexts that pass the MDL criterion and their ancestors."""
    pruned_levels = [materialize(evaluated_levels[-1].filter("pays"))]
    for contexts in reversed(evaluated_levels[:-1]):
        parents = (
            pruned_levels[0]
            .select(col("suffix").alias("id"), lit(True).alias("needed"))
            .distinct()
        )
        pruned_levels.insert(
            0,
            materialize(
                contexts.join(parents, "id", "left")
                .filter("pays OR needed")
                .drop("needed")
            ),
        )
    return pruned_levels
