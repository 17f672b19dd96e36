"""Deduplicate repeated substrings across a corpus using difference-cover sampling.

A difference cover is a set of residues modulo a period such that any two positions land in the set after the same
shift of less than one period. Two occurrences of a window therefore share an anchor (a shorter n-gram) that starts at
a cover position in both documents and at the same offset in the window. The algorithm has three steps:

1. Hash and shuffle only the anchors at cover positions, about a third of all positions.
2. Expand each duplicate anchor to the windows that contain it. No other window can be a duplicate.
3. Group identical windows, without generating pairs, and remove all but the first occurrence of each.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from playmart.llm.recurrence import find_entries_with_duplicate_keys
from playmart.llm.tables import select_document_texts
from playmart.llm.words import Words, to_list_array, hash_ngrams, slice_text_batches
from playmart.session import materialize

BYTES_PER_WORD = 6
# Periods whose minimal covers are perfect difference sets: every difference occurs exactly once.
PERIODS = (1, 3, 7, 13, 21, 31)


def difference_cover(period: int) -> tuple[int, ...]:
    """Return the first minimum-size set of residues whose differences cover every residue modulo `period`."""
    candidates = (
        (0, *rest)
        for size in range(period)
        for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def remove_duplicate_substrings(
    documents: DataFrame, window_size: int = 20
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_removed`, `removed` word ranges and deduplicated `text`.

    A word is removed if it falls in a window of `window_size` consecutive words that also occurs earlier, either in a
    document with a smaller id or in the same document. Duplicates are detected on the original input. Text is split on
    ASCII whitespace and windows are matched exactly, using 128-bit hashes. The remaining words are joined with a single
    space. Ranges are zero-based word offsets with an exclusive end.

    Null or blank texts have no words, texts shorter than a window lose no words, and long texts are not truncated. An
    id identifies one text: rows with the same id count as one occurrence and each receive the result. Rows with a null
    id are dropped, and empty input produces empty output.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one word")
    # A longer period hashes fewer positions, but its shorter anchors produce more chance matches.
    period = max(p for p in PERIODS if p == 1 or 3 * p <= 2 * window_size)
    anchor_size = window_size - period + 1
    cover_mask = np.isin(np.arange(period), difference_cover(period))

    def hash_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"])
            doc_indices, positions, remaining = _get_word_positions(words)
            starts = np.flatnonzero(
                cover_mask[positions % period]
                & (remaining >= anchor_size)
                & (positions + remaining >= window_size)
            )
            hashes = hash_ngrams(words.hashes(), anchor_size, starts).view(np.int64)
            yield np.column_stack(
                [
                    batch["doc_id"].to_numpy()[doc_indices[starts]],
                    positions[starts],
                    hashes,
                ]
            )

    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"])
            doc_indices, positions, remaining = _get_word_positions(words)
            near_anchor = _is_near_mark(
                words, batch["places"], before=period - 1, after=1
            )
            starts, hashes = (
                np.flatnonzero(near_anchor & (remaining >= window_size)),
                words.hashes(),
            )
            hash_halves = [
                hash_ngrams(hashes, window_size, starts, seed).view(np.int64)
                for seed in (1, 2)
            ]
            yield np.column_stack(
                [
                    batch["doc_id"].to_numpy()[doc_indices[starts]],
                    positions[starts],
                    *hash_halves,
                ]
            )

    def remove_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"])
            yield _remove_words(
                batch["doc_id"],
                words,
                _is_near_mark(words, batch["places"], before=0, after=window_size),
            )

    texts = select_document_texts(documents)
    n_words = (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // BYTES_PER_WORD
    duplicate_anchors = materialize(
        find_entries_with_duplicate_keys(
            texts, hash_anchors, int(n_words * cover_mask.mean()), key_from=2
        ).toDF("doc_id", "places")
    )
    n_anchors = duplicate_anchors.agg(F.sum(F.size("places"))).first()[0] or 0
    n_windows = min(n_words, n_anchors * period)
    duplicate_windows = find_entries_with_duplicate_keys(
        texts.join(duplicate_anchors.hint("merge"), "doc_id"),
        hash_windows,
        n_windows,
        key_from=2,
        spare_first=True,
    )
    marked_texts = texts.join(
        materialize(duplicate_windows.toDF("doc_id", "places")).hint("merge"),
        "doc_id",
        "left",
    )
    return marked_texts.mapInArrow(
        remove_windows,
        "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string",
    )


def _get_word_positions(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's document index, position in the document, and remaining word count (including itself)."""
    doc_indices = words.owners
    word_indices = np.arange(len(words.codes))
    return (
        doc_indices,
        word_indices - words.bounds[doc_indices],
        words.bounds[doc_indices + 1] - word_indices,
    )


def _is_near_mark(
    words: Words, marks: pa.ListArray, before: int, after: int
) -> np.ndarray:
    """Return a mask of the words in `[mark - before, mark + after)` for any marked position in their document."""
    doc_indices = np.repeat(
        np.arange(len(marks)), pc.list_value_length(marks).fill_null(0).to_numpy()
    )
    doc_starts = words.bounds[doc_indices]
    doc_ends = words.bounds[doc_indices + 1]
    n_bins = len(words.codes) + 1
    mark_offsets = doc_starts + marks.flatten().to_numpy()
    start_counts = np.bincount(
        np.clip(mark_offsets - before, doc_starts, doc_ends), minlength=n_bins
    )
    end_counts = np.bincount(
        np.clip(mark_offsets + after, doc_starts, doc_ends), minlength=n_bins
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _remove_words(
    doc_ids: pa.Array, words: Words, is_removed: np.ndarray
) -> pa.RecordBatch:
    doc_indices, positions, remaining = _get_word_positions(words)
    word_counts = words.counts.astype(np.int64)
    n_removed = np.bincount(doc_indices[is_removed], minlength=len(word_counts))
    first_indices = np.flatnonzero(
        is_removed & ((positions == 0) | ~np.roll(is_removed, 1))
    )
    last_indices = np.flatnonzero(
        is_removed & ((remaining == 1) | ~np.roll(is_removed, -1))
    )
    spans = pa.StructArray.from_arrays(
        [positions[first_indices], positions[last_indices] + 1], ["start", "end"]
    )
    retained_words = to_list_array(
        words.vocabulary.take(words.codes[~is_removed]), word_counts - n_removed
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_words": word_counts,
            "n_removed": n_removed,
            "removed": to_list_array(
                spans,
                np.bincount(doc_indices[first_indices], minlength=len(word_counts)),
            ),
            "text": pc.binary_join(
                retained_words, pa.scalar(" ", words.vocabulary.type)
            ),
        }
    )
