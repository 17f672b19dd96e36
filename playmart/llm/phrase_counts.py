"""Compute exact counts of the frequent phrases (n-grams) in a corpus, one phrase length at a time.

Texts are tokenized once, into blocks of about a million words. Frequent words are ranked, and a phrase is encoded as
the pair (prefix rank, last word rank). The frequent pairs are then ranked and become the prefixes for the next length.

Each length takes one request/reply exchange: a block sends its distinct pairs and their counts to the shards, which
reply with the ranks of the frequent ones. Pairs are pre-aggregated within each block, so there are no hot keys, and the
vocabulary is never broadcast or collected.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.functions.numbers import total
from playmart.llm import pair_tiles as tiles
from playmart.llm.words import (
    Words,
    distinct,
    to_list_array,
    concat_ranges,
    slice_text_batches,
)
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.operators.numbering import with_row_number
from playmart.session import materialize, stored

BLOCK_BYTES = 9 << 20
TEXT_BYTES_PER_SHARD = 12 << 20
MIN_SHARDS = 32
# Blocks are cogrouped with their replies in waves, so only a fraction of each is on executor disk at a time.
MAX_WAVES = 3
MIN_WAVE_BYTES = 128 << 20

# A request from one block to one shard. Word entries are (code, count) and pair entries are (address, count).
WORD_REQUEST_TYPE = pa.struct(
    {"shard": pa.int64(), "entries": pa.binary(), "words": pa.binary()}
)
BLOCK_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "counted": pa.bool_(),
        "doc_ids": pa.list_(pa.int64()),
        "n_words": pa.int64(),
        "lengths": pa.binary(),
        "codes": pa.binary(),
        "pieces": pa.list_(WORD_REQUEST_TYPE),
    }
)
# A block indexes its distinct pairs in sorted order, and `first` is the index of a request's first pair.
# Replies are keyed by pair index or word code.
PAIR_REQUEST_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "shard": pa.int64(),
        "first": pa.int64(),
        "entries": pa.binary(),
    }
)
REPLY_SCHEMA = pa.schema(
    {"block": pa.int64(), "shard": pa.int64(), "entries": pa.binary()}
)


class Phrases(NamedTuple):
    """The id, count and mark of the phrase of a given length that ends at each word position in a block.

    All three are 0 for an infrequent phrase, except that an infrequent single word keeps its count.
    """

    ids: np.ndarray
    counts: np.ndarray
    marks: np.ndarray


class CountSteps(NamedTuple):
    """Run-length encoded map from rank to count. A corpus of N words has fewer than sqrt(2N) distinct counts."""

    first_ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame) -> "CountSteps":
        histogram = (
            phrases.groupBy("count")
            .agg(count("*").alias("phrases"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        first_ids = np.cumsum(np.concatenate([[0, 1], histogram["phrases"].to_numpy()]))
        return cls(first_ids, np.concatenate([[0], histogram["count"].to_numpy()]))

    @property
    def id_limit(self) -> int:
        return int(self.first_ids[-1])

    def at(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]


@dataclass(frozen=True)
class PhraseCounts:
    """Frequent phrases by length: `levels[n - 1]` lists those of n words, and `hits[n - 1]` those in each block.

    Each phrase has a `count`, its rank as `id`, the ids of its `prefix` and last `word`, and a `shard`. Single words
    also have `group` and `text`. `distinct_words` includes infrequent words.
    """

    blocks: DataFrame
    levels: list[DataFrame]
    steps: list[CountSteps]
    hits: list[DataFrame]
    space: tiles.PairAddressSpace
    distinct_words: int
    waves: int

    def map_blocks(
        self,
        func: Callable[[dict, Iterator[Phrases]], pa.Table],
        schema: pa.Schema,
        marks: Sequence[DataFrame] = (),
    ) -> Iterator[DataFrame]:
        """Apply `func` to each block's row and its phrases, shortest first, yielding one DataFrame per wave.

        Callers should materialize each wave before requesting the next. `marks[n - 1]` optionally assigns a positive
        `mark` to phrases of n words, keyed by `id` and `shard`.
        """
        address_space = self.space
        steps = self.steps[: len(self.hits)]

        def process_block(block: pa.Table, replies: pa.Table) -> pa.Table:
            [row] = block.to_pylist()
            return func(row, _reconstruct_phrases(row, replies, address_space, steps))

        mark_replies = [
            materialize(_query_shards(hits, df, _mark_hits))
            for hits, df in zip(self.hits, marks, strict=False)
        ]
        replies = union_all(
            df.select("block", lit(sign * length).alias("length"), "entries")
            for sign, dfs in ((1, self.hits), (-1, mark_replies))
            for length, df in enumerate(dfs, 1)
        )
        blocks = self.blocks.select("block", "counted", "doc_ids", "lengths", "codes")
        for wave in range(self.waves):
            in_wave = pmod(xxhash64("block"), lit(self.waves)) == wave
            cogrouped = (
                blocks.where(in_wave)
                .groupBy("block")
                .cogroup(replies.where(in_wave).groupBy("block"))
            )
            yield cogrouped.applyInArrow(process_block, from_arrow_schema(schema))


def count_phrases(
    texts: DataFrame,
    max_length: int,
    min_count: int,
    break_pattern: str | None = None,
    end: str = "",
    locate: bool = False,
) -> PhraseCounts:
    """Find the phrases of up to `max_length` words that occur at least `min_count` times, including overlaps.

    `texts` has `doc_id` and the non-null columns `text`, `group` and `counted`. Text is split on ASCII whitespace, with
    A-Z lowercased. Each group has its own vocabulary, and only rows where `counted` is true contribute to the counts.
    Phrases never span two texts or a match of `break_pattern`. `end` is an optional token appended to each text. With
    `locate`, per-block hits are also computed for the longest phrases; they are always required for shorter ones.
    """
    if max_length < 1 or min_count < 1:
        raise ValueError("Phrases need at least one word and one occurrence")
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(MIN_SHARDS, total_bytes // TEXT_BYTES_PER_SHARD)

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches):
            yield pa.RecordBatch.from_pylist(
                [_block(table, num_shards, break_pattern, end)], BLOCK_SCHEMA
            )

    encoded = texts.select("doc_id", "group", "counted", "text").mapInArrow(
        encode_blocks, from_arrow_schema(BLOCK_SCHEMA)
    )
    with stored(encoded.withColumn("block", monotonically_increasing_id())) as blocks:
        words, hits, distinct_words = _count_words(
            blocks.select("block", "group", inline("pieces")), min_count
        )
        code_blocks = materialize(blocks.drop("pieces"))
    steps = CountSteps.of(words)
    num_waves = min(MAX_WAVES, max(1, total_bytes // MIN_WAVE_BYTES))
    address_space = tiles.PairAddressSpace(num_shards, steps.id_limit)
    phrase_counts = PhraseCounts(
        code_blocks, [words], [steps], [hits], address_space, distinct_words, num_waves
    )
    for length in range(2, max_length + 1):
        phrase_counts = _count_next_level(
            phrase_counts, min_count, locate or length < max_length
        )
    return phrase_counts


def join_subphrases(phrases: DataFrame, shorter: DataFrame) -> DataFrame:
    """Join each phrase to the `shorter` rows for its `head` (last word removed) and `tail` (first word removed).

    `shorter` must have a `suffix` column: 0 for a single word, otherwise the id of that phrase's own tail.
    """
    heads = shorter.select(col("id").alias("prefix"), struct("*").alias("head"))
    tails = shorter.select(
        col("prefix").alias("middle"), "word", struct("*").alias("tail")
    )
    with_head = lookup_join(phrases, heads, ["prefix"], heat_from=phrases).withColumn(
        "middle", col("head.suffix")
    )
    joined = lookup_join(
        with_head, tails, ["middle", "word"], spread_by=["id"], heat_from=with_head
    )
    return joined.withColumn("suffix", col("tail.id"))


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows into tables of up to roughly BLOCK_BYTES, each with a single `group` and `counted` value."""

    def split_by_group(buffer: list[pa.RecordBatch]) -> Iterator[pa.Table]:
        table = pa.Table.from_batches(buffer)
        indexed = table.select(["group", "counted"]).append_column(
            "row", pa.array(np.arange(len(table)))
        )
        for row_indices in indexed.group_by(
            ["group", "counted"], use_threads=False
        ).aggregate([("row", "list")])[2]:
            yield table.take(row_indices.values)

    buffer, buffered_bytes = [], 0
    for batch in slice_text_batches(batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BLOCK_BYTES:
            yield from split_by_group(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from split_by_group(buffer)


def _block(
    table: pa.Table, num_shards: int, break_pattern: str | None, end: str
) -> dict:
    """Dictionary-encode the texts as one block and hash-partition its local vocabulary into per-shard requests."""
    texts = pc.ascii_lower(table["text"].combine_chunks())
    is_counted = table["counted"][0].as_py()
    if end:
        texts = pc.binary_join_element_wise(
            texts, pa.scalar(end, texts.type), pa.scalar(" ", texts.type)
        )
    words = Words.of(
        pc.split_pattern_regex(texts, break_pattern).flatten()
        if break_pattern
        else texts
    )
    counts = np.bincount(words.codes)
    codes = np.flatnonzero(counts)
    shard_ids = words.vocabulary_hashes()[codes] % np.uint64(num_shards)
    order = np.argsort(shard_ids, kind="stable")
    codes = codes[order]
    word_bytes = (
        words.vocabulary.cast(pa.binary()).take(codes).to_numpy(zero_copy_only=False)
    )
    requests = [
        {
            "shard": shard,
            "entries": tiles.pack_entries(
                codes[span], counts[codes[span]] * is_counted
            ),
            "words": tiles.compress_bytes(b" ".join(word_bytes[span])),
        }
        for shard, span in tiles.iter_shard_slices(shard_ids[order])
    ]
    return {
        "group": table["group"][0].as_py(),
        "counted": is_counted,
        "doc_ids": table["doc_id"].to_pylist(),
        "n_words": len(words.codes),
        "lengths": tiles.packed(words.counts),
        "codes": tiles.packed(words.codes),
        "pieces": requests,
    }


def _count_words(pieces: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame, int]:
    """Return the frequent words, the per-block replies (id if frequent, else count) and the distinct word count."""

    def sum_word_counts(
        requests: pa.Table, entries: np.ndarray
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        joined_words = pa.array(
            map(tiles.decompressed, requests["words"].to_pylist()), pa.binary()
        )
        words = pc.split_pattern(joined_words, " ").flatten().dictionary_encode()
        counts = np.zeros(len(words.dictionary), np.int64)
        np.add.at(counts, words.indices.to_numpy(), entries[1])
        return words, counts

    def summarize_shard(requests: pa.Table) -> pa.Table:
        words, counts = sum_word_counts(requests, _entries(requests)[0])
        frequent = pa.StructArray.from_arrays(
            [words.dictionary, counts], ["text", "count"]
        ).filter(counts >= min_count)
        summary = {
            "distinct_words": [np.count_nonzero(counts)],
            "frequent": to_list_array(frequent, [len(frequent)]),
        }
        return pa.table(
            {"group": requests["group"][:1], "shard": requests["shard"][:1], **summary}
        )

    def build_word_replies(requests: pa.Table, ranked: pa.Table) -> pa.Table:
        entries, bounds = _entries(requests)
        words, counts = sum_word_counts(requests, entries)
        [ids] = _lookup_values(
            words.dictionary, ranked["text"].cast(pa.binary()), ranked["id"].to_numpy()
        )
        word_indices = words.indices.to_numpy()
        return _build_replies(
            requests,
            bounds,
            entries[0],
            ids[word_indices],
            np.where(ids, 0, counts)[word_indices],
        )

    summary_schema = "group string, shard long, distinct_words long, frequent array<struct<text binary, count long>>"
    with stored(
        pieces.groupBy("group", "shard").applyInArrow(summarize_shard, summary_schema)
    ) as summaries:
        [distinct_words] = summaries.agg(total("distinct_words")).first()
        unranked = summaries.select("group", "shard", inline("frequent"))
        ranked = with_row_number(unranked, "id", [desc("count"), "group", "text"])
    words = ranked.selectExpr(
        "id",
        "count",
        "0L AS prefix",
        "id AS word",
        "shard",
        "group",
        "string(text) AS text",
    )
    return (
        words,
        materialize(
            _query_shards(pieces, words, build_word_replies, ["group", "shard"])
        ),
        distinct_words,
    )


def _count_next_level(
    phrase_counts: PhraseCounts, min_count: int, locate: bool
) -> PhraseCounts:
    """Count the next phrase length. A phrase is a candidate only if its head and tail subphrases are both frequent."""
    address_space = phrase_counts.space
    address_space.require_rows(phrase_counts.steps[-1].id_limit)

    def count_block_pairs(block: dict, levels: Iterator[Phrases]) -> pa.Table:
        word_ids = prefix_ids = next(levels).ids
        for level in levels:
            prefix_ids = level.ids
        end_positions = _find_extensible_positions(prefix_ids, block)
        addresses, counts = tiles.count_pairs(
            prefix_ids[end_positions - 1], word_ids[end_positions], address_space
        )
        counts *= block["counted"]
        requests = [
            {
                "block": block["block"],
                "shard": shard,
                "first": span.start,
                "entries": tiles.pack_entries(addresses[span], counts[span]),
            }
            for shard, span in tiles.iter_shard_slices(
                addresses // address_space.shard_span
            )
        ]
        return pa.Table.from_pylist(requests, PAIR_REQUEST_SCHEMA)

    def find_frequent_pairs(requests: pa.Table) -> pa.Table:
        addresses, counts = tiles.sum_by_key(*_entries(requests)[0])
        addresses = addresses[counts >= min_count]
        counts = counts[counts >= min_count]
        prefix, word = address_space.pair(addresses)
        return pa.table(
            {
                "count": counts,
                "prefix": prefix,
                "word": word,
                "shard": addresses // address_space.shard_span,
            }
        )

    def build_pair_replies(requests: pa.Table, ranked: pa.Table) -> pa.Table:
        (addresses, _), bounds = _entries(requests)
        prefix, word, ids = (
            ranked[name].to_numpy() for name in ("prefix", "word", "id")
        )
        pair_indices = concat_ranges(requests["first"].to_numpy(), np.diff(bounds))
        [ids] = _lookup_values(addresses, address_space.address(prefix, word), ids)
        return _build_replies(requests, bounds, pair_indices, ids, np.zeros_like(ids))

    with ExitStack() as stack:
        requests = union_all(
            [
                stack.enter_context(stored(wave))
                for wave in phrase_counts.map_blocks(
                    count_block_pairs, PAIR_REQUEST_SCHEMA
                )
            ]
        )
        unranked = requests.groupBy("shard").applyInArrow(
            find_frequent_pairs, "count long, prefix long, word long, shard long"
        )
        phrases = with_row_number(
            stack.enter_context(stored(unranked)),
            "id",
            [desc("count"), "prefix", "word"],
        )
        hits = (
            [materialize(_query_shards(requests, phrases, build_pair_replies))]
            if locate
            else []
        )
    steps = [*phrase_counts.steps, CountSteps.of(phrases)]
    return replace(
        phrase_counts,
        levels=[*phrase_counts.levels, phrases],
        steps=steps,
        hits=phrase_counts.hits + hits,
    )


def _query_shards(
    pieces: DataFrame,
    lookup_df: DataFrame,
    reply_func: Callable[[pa.Table, pa.Table], pa.Table],
    group_keys: Sequence[str] = ("shard",),
) -> DataFrame:
    """Cogroup the requests in `pieces` with `lookup_df` and build each shard's replies with `reply_func`."""
    return (
        pieces.groupBy(*group_keys)
        .cogroup(lookup_df.groupBy(*group_keys))
        .applyInArrow(reply_func, from_arrow_schema(REPLY_SCHEMA))
    )


def _mark_hits(hits: pa.Table, marks: pa.Table) -> pa.Table:
    (keys, ids, _), bounds = _entries(hits)
    [values] = _lookup_values(ids, marks["id"], marks["mark"].to_numpy())
    return _build_replies(hits, bounds, keys, values.view(np.int64))


def _entries(pieces: pa.Table, columns: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Unpack and concatenate the entries of `pieces`, returning a matrix (one row per column) and their offsets."""
    parts = [tiles.unpack_entries(data) for data in pieces["entries"].to_pylist()]
    entries = (
        np.concatenate(parts, axis=1) if parts else np.zeros((columns, 0), np.int64)
    )
    return entries, np.cumsum([0, *(part.shape[1] for part in parts)])


def _build_replies(
    pieces: pa.Table, bounds: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    """Build a reply to each request in `pieces`, dropping entries whose non-key values are all 0 and empty replies."""
    nonzero_indices = np.flatnonzero(np.any(columns[1:], axis=0))
    request_keys = pieces.select(["block", "shard"]).to_pylist()
    rows = [
        {
            **request_key,
            "entries": tiles.pack_entries(*(column[indices] for column in columns)),
        }
        for request_key, indices in zip(
            request_keys,
            np.split(nonzero_indices, np.searchsorted(nonzero_indices, bounds[1:-1])),
            strict=True,
        )
        if len(indices)
    ]
    return pa.Table.from_pylist(rows, REPLY_SCHEMA)


def _lookup_values(
    query_keys: np.ndarray | pa.Array,
    keys: np.ndarray | pa.ChunkedArray,
    *values: np.ndarray
) -> list:
    """Look up `query_keys` in `keys` and return the matches from each `values` array, with 0 for missing keys."""
    key_array = (
        pa.array(keys) if isinstance(keys, np.ndarray) else keys.combine_chunks()
    )
    indices = pc.index_in(query_keys, value_set=key_array).fill_null(-1).to_numpy()
    return [np.append(column, 0)[indices] for column in values]


def _find_extensible_positions(ids: np.ndarray, block: dict) -> np.ndarray:
    """Return the positions i where frequent phrases end at both i - 1 and i within the same text segment."""
    is_extensible = np.zeros(len(ids) + 1, bool)
    is_extensible[1:-1] = (ids[1:] > 0) & (ids[:-1] > 0)
    is_extensible[np.cumsum(tiles.unpacked(block["lengths"])[0])] = False
    return np.flatnonzero(is_extensible)


def _reconstruct_phrases(
    block: dict,
    replies: pa.Table,
    address_space: tiles.PairAddressSpace,
    steps: list[CountSteps],
) -> Iterator[Phrases]:
    """Rebuild a block's phrases, shortest first, from its word codes and the shard replies.

    In `replies`, hits have a positive `length` and marks have the negated length.
    """
    [keys] = tiles.unpacked(block["codes"])
    num_words = len(keys)
    end_positions = slice(None)
    request_keys = np.arange(keys.max(initial=0) + 1)
    for length, count_steps in enumerate(steps, 1):
        (hit_indices, ids, infrequent_counts), _ = _entries(
            replies.filter(pc.equal(replies["length"], length)), 3
        )
        (mark_indices, marks), _ = _entries(
            replies.filter(pc.equal(replies["length"], -length)), 2
        )
        phrases = Phrases(
            np.zeros(num_words, np.int64),
            np.zeros(num_words, np.int64),
            np.zeros(num_words),
        )
        (
            phrases.ids[end_positions],
            phrases.counts[end_positions],
            phrases.marks[end_positions],
        ) = _lookup_values(
            keys,
            request_keys[hit_indices],
            ids,
            count_steps.at(ids) + infrequent_counts,
            *_lookup_values(hit_indices, mark_indices, marks.view(np.float64))
        )
        yield phrases
        if length == 1:
            word_ids = phrases.ids
        if length < len(steps):
            end_positions = _find_extensible_positions(phrases.ids, block)
            keys = address_space.address(
                phrases.ids[end_positions - 1], word_ids[end_positions]
            )
            request_keys = distinct(keys)
