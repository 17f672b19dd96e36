"""A document quality classifier trained on pairwise preferences.

In the Bradley-Terry model, the probability that one document is preferred to another is the logistic function of the
difference of their strengths. Strength is a sum of piecewise linear functions of text statistics, so it is fitted by
logistic regression, without an intercept, on pairwise feature differences. Strengths only rank documents; the
rejection threshold is a quantile of the strengths over the whole corpus.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from playmart.llm.tables import select_document_texts
from playmart.llm.words import (
    STOP_WORDS,
    Words,
    to_list_array,
    find_run_starts,
    hash_ngrams,
    slice_text_batches,
)
from playmart.session import materialize

# Each pattern yields one feature: the fraction of a text's words that match it.
WORD_SHAPE_PATTERNS = {
    "shouted": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "without_letters": r"^\PL*$",
    "with_symbols": r"""[^\pL\pM\pN.,;:'"?()-]""",
    "ending_a_clause": r"[.,;:?]$",
}
KNOT_QUANTILES = (0.0, 0.02, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.98, 1.0)
PAIRS_PER_LABEL = 3
MIN_PAIRS = 5_000
RIDGE_PENALTY = 1.0
NEWTON_STEPS = 50
QUANTILE_ACCURACY = 100_000


def compute_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: its log length, and ratios that separate prose from lists, noise, all caps and repetition."""
    words = Words.of(texts)
    text_indices = words.owners
    word_counts = words.counts
    vocabulary = words.vocabulary

    def mean_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(word_counts)) / np.maximum(
            word_counts, 1
        )

    def compute_repetition_ratios(
        values: np.ndarray, indices: np.ndarray
    ) -> list[np.ndarray]:
        """Return two ratios to each text's word count: all duplicate values, and duplicates of the most frequent value."""
        keys = np.sort(
            (indices << 40)
            | (values.astype(np.uint64) & np.uint64((1 << 40) - 1)).astype(np.int64)
        )
        starts = find_run_starts(keys)
        repeats = np.diff(starts, append=len(keys)) - 1
        max_repeats = np.zeros(len(word_counts), np.int64)
        np.maximum.at(max_repeats, keys[starts] >> 40, repeats)
        return [
            mean_per_word(keys[starts] >> 40, repeats),
            max_repeats / np.maximum(word_counts, 1),
        ]

    normalized = pc.ascii_trim(pc.utf8_lower(vocabulary), ".,;:?")
    word_features = [
        pc.utf8_length(vocabulary),
        pc.is_in(normalized, pa.array(sorted(STOP_WORDS), normalized.type)),
        *(
            pc.match_substring_regex(vocabulary, pattern)
            for pattern in WORD_SHAPE_PATTERNS.values()
        ),
    ]
    is_valid_ngram = text_indices[3:] == text_indices[: max(len(text_indices) - 3, 0)]
    repeats_previous = (words.codes[1:] == words.codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    return np.column_stack(
        [
            np.log1p(word_counts),
            *(
                mean_per_word(
                    text_indices, feature.to_numpy(zero_copy_only=False)[words.codes]
                )
                for feature in word_features
            ),
            mean_per_word(text_indices[1:][repeats_previous]),
            *compute_repetition_ratios(words.codes, text_indices),
            *compute_repetition_ratios(
                hash_ngrams(words.codes.astype(np.uint64), 4)[is_valid_ngram],
                text_indices[3:][is_valid_ngram],
            ),
        ]
    )


@dataclass(frozen=True)
class Ranking:
    """A fitted Bradley-Terry model. Each feature ramps linearly from 0 to 1 as its statistic goes from `low` to `high`."""

    statistic: np.ndarray
    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, statistics: np.ndarray, winners: np.ndarray, losers: np.ndarray
    ) -> "Ranking":
        """Fit the model on pairs of row indices into `statistics`. With no pairs, all documents get the same strength."""
        knots = (
            [np.unique(np.quantile(column, KNOT_QUANTILES)) for column in statistics.T]
            if len(winners)
            else []
        )
        ramps = [
            (index, *bounds)
            for index, points in enumerate(knots)
            for bounds in zip(points, points[1:], strict=False)
        ]
        statistic, low, high = np.array(ramps).reshape(-1, 3).T
        unfitted = cls(statistic.astype(int), low, high, np.zeros(len(ramps)))
        features = unfitted.features(statistics)
        # Scale the penalty so that reusing rows across pairs does not weaken regularisation.
        ridge_penalty = RIDGE_PENALTY * max(1.0, len(winners) / max(len(statistics), 1))
        return cls(
            unfitted.statistic,
            low,
            high,
            _fit_logistic_regression(
                features[winners] - features[losers], 1.0, ridge_penalty
            ),
        )

    def features(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(
            (statistics[:, self.statistic] - self.low) / (self.high - self.low), 0, 1
        )

    def strengths(self, statistics: np.ndarray) -> np.ndarray:
        """Return each row's strength, rounded so that identical texts tie regardless of floating-point summation order."""
        return np.round(self.features(statistics) @ self.weights, 9)


def sample_preference_pairs(is_good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return winner and loser row indices for a seeded sample of (good, bad) pairs, avoiding the full cross product."""
    winners = np.flatnonzero(is_good)
    losers = np.flatnonzero(~is_good)
    if not len(winners) or not len(losers):
        return winners[:0], losers[:0]
    rng = np.random.default_rng(0)
    num_pairs = max(MIN_PAIRS, PAIRS_PER_LABEL * len(is_good))
    return rng.choice(winners, num_pairs), rng.choice(losers, num_pairs)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    score_threshold: float = 0.7,
    max_labelled: int = 20_000,
) -> DataFrame:
    """Return each row's `doc_id`, `strength`, `score` from 0 to 1, and `kept`: whether it reaches `score_threshold`.

    `labels` has `doc_id` and `quality` (1 or 0). The model is fitted on at most `max_labelled` rows, sampled by hash.
    The lowest-ranked `reject_fraction` of all documents is rejected; it defaults to the fraction of bad documents
    estimated from the labels. The score increases with strength and equals `score_threshold` at the cutoff; ties at the
    cutoff are kept.

    A document is scored on its full text alone, and null texts are treated as empty. Null labels are ignored, and an id
    with conflicting labels counts as bad. Unless both classes are present, no ranking can be fitted and every document
    is kept. Duplicate rows are each scored, rows with a null id are dropped, and empty input returns no rows.
    """

    def extract_statistics(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            values = compute_text_features(batch["text"]).astype(np.float32)
            rows = to_list_array(values.ravel(), np.full(len(values), values.shape[1]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": rows})

    def predict_strengths(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strengths = model.strengths(_to_matrix(batch["statistics"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "strength": strengths})

    doc_statistics = materialize(
        select_document_texts(documents).mapInArrow(
            extract_statistics, "doc_id long, statistics array<float>"
        )
    )
    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
    )
    labelled = doc_statistics.join(doc_labels, "doc_id").orderBy(
        xxhash64("doc_id"), "doc_id", "statistics"
    )
    sample = labelled.limit(max_labelled).toArrow()
    statistics = _to_matrix(sample["statistics"].combine_chunks())
    is_good = sample["good"].to_numpy().astype(bool)
    model = Ranking.fit(statistics, *sample_preference_pairs(is_good))
    doc_strengths = materialize(
        doc_statistics.mapInArrow(predict_strengths, "doc_id long, strength double")
    )

    strength = col("strength")
    slope, intercept = _fit_calibration(model.strengths(statistics), is_good)
    if reject_fraction is None:
        reject_fraction = (
            doc_strengths.agg(avg(_sigmoid(-slope * strength - intercept))).first()[0]
            or 0.0
        )
    cutoff = (
        doc_strengths.agg(
            percentile_approx(strength, reject_fraction, QUANTILE_ACCURACY)
        ).first()[0]
        or 0.0
    )
    score = _sigmoid(
        slope * (strength - cutoff) + math.log(score_threshold / (1 - score_threshold))
    )
    scored = doc_strengths.withColumn(
        "score",
        when(strength >= cutoff, greatest(score, lit(score_threshold))).otherwise(
            score
        ),
    )
    return scored.withColumn("kept", col("score") >= score_threshold)


def _to_matrix(rows: pa.ListArray) -> np.ndarray:
    values = rows.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(rows), len(values) // max(len(rows), 1))


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def _fit_calibration(strengths: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map a strength to the log odds of a good label."""
    if not len(is_good) or np.ptp(strengths) == 0:
        return 1.0, 0.0
    center = strengths.mean()
    slope, intercept = _fit_logistic_regression(
        np.column_stack([strengths - center, np.ones(len(is_good))]),
        is_good,
        RIDGE_PENALTY / 100,
    )
    slope = max(float(slope), 0.01)
    return slope, float(intercept - slope * center)


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray | float, ridge_penalty: float
) -> np.ndarray:
    """Return the weights that minimise logistic loss plus a ridge penalty, using Newton's method with step halving."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + ridge_penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + ridge_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + ridge_penalty * weights
        )
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max(initial=0) < 1e-6:
            break
    return weights
