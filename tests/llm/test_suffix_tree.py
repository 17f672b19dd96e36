"""Compare the suffix tree with a dict-based reference implementation. Texts defined here are synthetic."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from playmart.llm import phrase_counts, queries
from playmart.llm.suffix_tree import fit_suffix_tree
from playmart.llm.tables import read_table
from tests.llm.plain import ASCII_LOWER, split_words
from tests.support.compare import assert_rows

TEXTS_SCHEMA = "doc_id long, text string, learn boolean"


def tokens_of(text: str | None) -> list[str | None]:
    return [*split_words((text or "").translate(ASCII_LOWER)), None]


class ReferenceSuffixTree:
    def __init__(self, texts, max_depth=3, min_count=10):
        self.follows = defaultdict(Counter)
        self.max_depth = max_depth
        for tokens in map(tokens_of, texts):
            for i, token in enumerate(tokens):
                for depth in range(min(i, max_depth) + 1):
                    self.follows[tuple(tokens[i - depth : i])][token] += 1
        self.words = self.follows.pop((), Counter())
        self.root_mass = self.words.total() + len(self.words) + 1
        self.own, self.backoff, self.nodes = {}, {}, {()}
        for context in sorted(self.follows, key=len):
            total = self.follows[context].total()
            if probs := {
                token: (n - 0.5) / total
                for token, n in self.follows[context].items()
                if n >= min_count
            }:
                parent_probs = {
                    token: self.probability(context[1:], token) for token in probs
                }
                backoff_mass = 1 - sum(probs.values())
                self.own[context], self.backoff[context] = probs, backoff_mass / (
                    1 - sum(parent_probs.values())
                )
                divergence = sum(
                    p * math.log(p / parent_probs[token]) for token, p in probs.items()
                )
                if (
                    total
                    * (divergence + backoff_mass * math.log(self.backoff[context]))
                    >= len(probs) * math.log(total) / 2
                ):
                    self.nodes |= {context[start:] for start in range(len(context))}

    def probability(self, context: tuple, token: str | None) -> float:
        if not context:
            return (self.words[token] + 1) / self.root_mass
        return self.own[context].get(token) or self.backoff[context] * self.probability(
            context[1:], token
        )

    def scored(self, text: str | None) -> tuple:
        tokens = tokens_of(text)
        histories = (
            tuple(tokens[max(0, i - self.max_depth) : i]) for i in range(len(tokens))
        )
        contexts = [
            next(
                history[i:]
                for i in range(len(history) + 1)
                if history[i:] in self.nodes
            )
            for history in histories
        ]
        return (
            len(tokens),
            sum(token in self.words for token in tokens),
            math.fsum(math.log10(self.probability((), token)) for token in tokens),
            math.fsum(
                math.log10(self.probability(*pair))
                for pair in zip(contexts, tokens, strict=True)
            ),
            sum(map(len, contexts)) / len(tokens),
        )


def make_text_with_dependency(seed: int) -> str:
    """Generate random letters mixed with phrases in which the word after 'of the' depends on the word before it."""
    rng = random.Random(seed)
    fragments = [*"abcdefgh", "end of the line", "Top of the hill", "END"]
    return " ".join(rng.choices(fragments, k=rng.randrange(80)))


def test_sample_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample
):
    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    reference = ReferenceSuffixTree(
        text for doc_id, text in rows if not held_out[doc_id]
    )
    scores = {doc_id: reference.scored(text) for doc_id, text in rows}
    result_df = queries.language_scores(spark, sample)
    assert result_df.dtypes[:7] == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        *((name, "bigint") for name in ("n_tokens", "n_known", "train_tokens")),
        ("base_score", "double"),
        ("score", "double"),
    ]
    train_tokens = reference.words.total()
    assert_rows(
        result_df,
        [
            (doc_id, held_out[doc_id], *metrics[:2], train_tokens, *metrics[2:])
            for doc_id, metrics in scores.items()
        ],
    )
    gains = [
        score - base_score
        for doc_id, (*_, base_score, score, _) in scores.items()
        if held_out[doc_id]
    ]
    assert sum(gain > 0 for gain in gains) > 0.8 * len(gains)


def test_handles_edge_case_rows_and_prunes_uninformative_contexts(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
        }
    )
    monkeypatch.setattr(phrase_counts, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(phrase_counts, "MIN_WAVE_BYTES", 330_000)
    rows = [
        (doc_id, make_text_with_dependency(doc_id), doc_id % 5 > 0)
        for doc_id in range(400)
    ]
    rows += [
        (400, None, True),
        (401, "", False),
        (None, "unseen É", None),
        (402, "a of the z " * 60_000, False),
    ]
    rows += [rows[1], rows[1]]
    documents_df = spark.createDataFrame(rows, TEXTS_SCHEMA).selectExpr(
        "*", "1 AS group", "'no' AS counted", "2 AS block"
    )
    tree = fit_suffix_tree(documents_df, col("learn"))
    reference = ReferenceSuffixTree(text for _, text, is_train in rows if is_train)
    assert_rows(
        tree.scores(),
        [
            (doc_id, bool(is_train), *reference.scored(text))
            for doc_id, text, is_train in rows
        ],
    )

    contexts = {row.context for row in tree.contexts().collect()}
    assert contexts == {" ".join(node) for node in reference.nodes if node}
    assert {"end of the", "top of the", "of the", "the"} <= contexts and not {
        "a b",
        "a end",
        "a end of",
    } & contexts
    for node in reference.nodes:
        assert sum(
            reference.probability(node, token)
            for token in [*reference.words, "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b", False)]], ids=["no rows", "no training rows"]
)
def test_handles_empty_training_set(spark, rows):
    tree = fit_suffix_tree(
        spark.createDataFrame(rows, TEXTS_SCHEMA), col("learn"), max_depth=1
    )
    assert_rows(tree.scores(), [(1, False, 3, 0, 0.0, 0.0, 0.0)] * len(rows))
