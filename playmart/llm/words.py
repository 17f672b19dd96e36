"""Vectorized tokenization and n-gram hashing for batches of texts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i if in is it its not of on or she that the their
    there they this to was we were which will with would you
    als am auch auf aus bei das dass dem den der des die ein eine er es für hat ich im ist mit nach nicht sich sie sind
    und von war wie wir zu
    au aux avec ce dans de du elle en est et il je la le les mais ne nous par pas plus pour que qui se son sur un une
    al como con del el ha las lo los más no para pero por su una y
    """.split())


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts. Text i is `codes[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. A null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        ).spelled(encoded.dictionary)

    def spelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy that uses `vocabulary`, dropping the words that map to an empty string."""
        empty_indices = np.flatnonzero(
            (pc.binary_length(vocabulary).to_numpy() == 0)[self.codes]
        )
        return Words(
            vocabulary,
            np.delete(self.codes, empty_indices),
            self.bounds - np.searchsorted(empty_indices, self.bounds),
        )

    def normalized(self) -> "Words":
        """Return a copy with words lowercased and non-alphanumeric characters removed."""
        return self.spelled(
            pc.replace_substring_regex(
                pc.utf8_lower(self.vocabulary), r"[^\pL\pN]+", ""
            )
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into about SLICE_BYTES of `text` each, to bound the size of derived arrays."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts = find_run_starts(end_offsets // SLICE_BYTES)
        for start, length in zip(
            starts, np.diff(starts, append=len(end_offsets)), strict=True
        ):
            yield batch.slice(start, length)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mix of 64-bit values."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(
    hashes: np.ndarray, length: int, starts: np.ndarray | None = None, seed: int = 0
) -> np.ndarray:
    """Hash the n-gram of `length` words at each of `starts`, or by default at every position with enough words left."""
    n_ngrams = max(len(hashes) - length + 1, 0) if starts is None else len(starts)
    weighted_sums = np.zeros(n_ngrams, np.uint64)
    for offset, factor in enumerate(
        splitmix64(np.arange(length) + (seed << 32)) | np.uint64(1)
    ):
        weighted_sums += (
            hashes[offset : offset + n_ngrams]
            if starts is None
            else hashes[offset:][starts]
        ) * factor
    return splitmix64(weighted_sums)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster than `np.unique` on large integers."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def lists_overlap(
    lists: pa.ListArray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix of whether `lists[rows[i]]` and `lists[columns[j]]` intersect. Meant for short lists."""
    offsets = lists.offsets.to_numpy()
    list_indices = np.concatenate([rows, columns])
    lengths = np.diff(offsets)[list_indices]
    values = lists.values.to_numpy()[concat_ranges(offsets[list_indices], lengths)]
    parent_indices = np.arange(len(list_indices)).repeat(lengths)
    shared_values = np.intersect1d(
        values[parent_indices < len(rows)], values[parent_indices >= len(rows)]
    )
    incidence = np.zeros((len(list_indices), len(shared_values)), np.float32)
    is_shared = np.isin(values, shared_values)
    incidence[
        parent_indices[is_shared], np.searchsorted(shared_values, values[is_shared])
    ] = 1
    return incidence[: len(rows)] @ incidence[len(rows) :].T > 0
