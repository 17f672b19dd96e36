"""Detect benchmark contamination in training documents using BM25 retrieval.

Benchmark items are indexed, and every passage of every document is used as a query. Each posting's weight is its BM25
score normalized by the item's self-score, so a single threshold applies to all items. Retrieval uses block-max WAND
with a fixed threshold, vectorized over many passages: posting list upper bounds prune passages, block maxima prune
ranges of items, and only the remaining blocks are scored. Candidates are then verified by n-gram overlap with the
question and the answer.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields
from itertools import islice
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    xxhash64,
)

from playmart.llm.tables import select_document_texts
from playmart.llm.words import (
    WORD_PATTERN,
    Words,
    distinct,
    to_list_array,
    concat_ranges,
    find_run_starts,
    hash_ngrams,
    slice_text_batches,
)
from playmart.operators.joins import lookup_join
from playmart.session import materialize, setting
from playmart.sources.filesystem import FileSystems

K1, B = 1.2, 0.75
# Items are indexed in sections of this many words. Passages are twice as long with 50% overlap, so any section that
# appears in a document fits within a single passage.
SECTION_WORDS = 64
SECTIONS_PER_BLOCK = 8
NGRAM_WORDS = 3
CELLS_PER_STEP = 1 << 15
# Number of tokenized text slices a task buffers per pass over the shards, when there is more than one shard.
MAX_BUFFERED_SLICES = 64
MATCH_SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index whose posting lists are split into blocks of consecutive sections.

    Term t, an index into the sorted `terms`, spans the blocks `term_blocks[t]:term_blocks[t + 1]`. Block b spans the
    postings `block_postings[b]:block_postings[b + 1]`.
    """

    terms: np.ndarray
    term_max: np.ndarray
    term_blocks: np.ndarray
    block_ranges: np.ndarray
    block_max: np.ndarray
    block_postings: np.ndarray
    sections: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, terms: np.ndarray, sections: np.ndarray, weights: np.ndarray
    ) -> "BlockMaxIndex":
        order = np.lexsort([sections, terms])
        terms = terms[order]
        sections = sections[order]
        weights = weights[order]
        term_starts = find_run_starts(terms)
        block_starts = np.union1d(
            term_starts, find_run_starts(sections // SECTIONS_PER_BLOCK)
        )
        return cls(
            terms=terms[term_starts],
            term_max=np.maximum.reduceat(weights, term_starts),
            term_blocks=np.append(
                np.searchsorted(block_starts, term_starts), len(block_starts)
            ),
            block_ranges=sections[block_starts] // SECTIONS_PER_BLOCK,
            block_max=np.maximum.reduceat(weights, block_starts),
            block_postings=np.append(block_starts, len(terms)),
            sections=sections,
            weights=weights,
        )

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id for each hash, or -1 if the term is not in the index."""
        positions = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[positions] == hashes, positions, -1)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, section, score) whose score is at least `threshold`.

        The input (query, term) pairs must be distinct and sorted by query.
        """
        query_mask = (np.bincount(queries, self.term_max[terms]) >= threshold)[queries]
        queries = queries[query_mask]
        terms = terms[query_mask]
        num_ranges = int(self.block_ranges.max()) + 1
        batch_size = max(1, CELLS_PER_STEP // num_ranges // SECTIONS_PER_BLOCK)
        splits = find_run_starts(queries // batch_size)
        for batch_queries, batch_terms in zip(
            np.split(queries, splits)[1:], np.split(terms, splits)[1:], strict=True
        ):
            counts = self.term_blocks[batch_terms + 1] - self.term_blocks[batch_terms]
            blocks = concat_ranges(self.term_blocks[batch_terms], counts)
            cells = (
                np.repeat((batch_queries - batch_queries[0]) * num_ranges, counts)
                + self.block_ranges[blocks]
            )
            block_mask = (np.bincount(cells, self.block_max[blocks]) >= threshold)[
                cells
            ]
            blocks = blocks[block_mask]
            cells = cells[block_mask]
            counts = self.block_postings[blocks + 1] - self.block_postings[blocks]
            postings = concat_ranges(self.block_postings[blocks], counts)
            query_starts = (cells - self.block_ranges[blocks]) * SECTIONS_PER_BLOCK
            slots = np.repeat(query_starts, counts) + self.sections[postings]
            scores = np.bincount(slots, self.weights[postings])
            for slot in np.flatnonzero(scores >= threshold).tolist():
                query, section = divmod(slot, num_ranges * SECTIONS_PER_BLOCK)
                yield int(batch_queries[0]) + query, section, float(scores[slot])


class Tokenized(NamedTuple):
    """A batch of tokenized documents: their ids, their words, and the hash of each vocabulary entry."""

    ids: list[int]
    words: Words
    hashes: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Tokenized":
        words = Words.of(batch["text"]).normalized()
        return cls(batch["doc_id"].to_pylist(), words, words.vocabulary_hashes())


@dataclass(frozen=True)
class Shard:
    """An index over a subset of the benchmark items.

    `item_of` maps each section to its item. The n-gram hashes of item i are `phrases[bounds[i]:bounds[i + 1]]`.
    """

    index: BlockMaxIndex
    item_of: np.ndarray
    item_ids: np.ndarray
    asked: np.ndarray
    phrases: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, postings: pa.Table) -> "Shard":
        items = items.sort_by("entry")
        item_indices = np.searchsorted(
            items["entry"].to_numpy(), postings["entry"].to_numpy()
        )
        section_keys, sections = np.unique(
            (item_indices << 32) | postings["section"].to_numpy(), return_inverse=True
        )
        terms = postings["term"].to_numpy().view(np.uint64)
        weights = postings["weight"].to_numpy()
        ngrams = [
            hash_ngrams(tokens.values.to_numpy().view(np.uint64), NGRAM_WORDS)
            for tokens in items["terms"]
        ]
        return cls(
            index=BlockMaxIndex.of(terms, sections, weights),
            item_of=section_keys >> 32,
            item_ids=items["item_id"].to_numpy(),
            asked=items["n_asked"].to_numpy(),
            phrases=np.concatenate(ngrams),
            bounds=np.cumsum([0, *map(len, ngrams)]),
        )

    def packed(self) -> bytes:
        arrays, buffer = dict(vars(self)), io.BytesIO()
        index = arrays.pop("index")
        np.savez(buffer, **vars(index), **arrays)
        return buffer.getvalue()

    @classmethod
    def unpacked(cls, data: bytes) -> "Shard":
        arrays = dict(np.load(io.BytesIO(data)))
        index = BlockMaxIndex(
            **{field.name: arrays.pop(field.name) for field in fields(BlockMaxIndex)}
        )
        return cls(index, **arrays)

    def retrieve(self, docs: Tokenized, min_score: float) -> Iterator[tuple]:
        """Yield `doc_id`, `item_id`, best score and `_compute_overlaps` metrics for each item a document retrieves."""
        words = docs.words
        passage_to_doc, queries, terms = _split_passages(
            words, self.index.numbers(docs.hashes)[words.codes]
        )
        scores_by_doc: dict[int, dict[int, float]] = {}
        for query, section, score in self.index.search(queries, terms, min_score):
            scores = scores_by_doc.setdefault(int(passage_to_doc[query]), {})
            item = int(self.item_of[section])
            scores[item] = max(score, scores.get(item, 0.0))
        for doc, scores in scores_by_doc.items():
            hashes = docs.hashes[words.codes[words.bounds[doc] : words.bounds[doc + 1]]]
            doc_ngrams = distinct(hash_ngrams(hashes, NGRAM_WORDS))
            for item, score in scores.items() if len(doc_ngrams) else ():
                overlaps = _compute_overlaps(
                    self.phrases[self.bounds[item] : self.bounds[item + 1]],
                    self.asked[item],
                    doc_ngrams,
                )
                yield docs.ids[doc], int(self.item_ids[item]), round(
                    score, 9
                ), *overlaps


def split_benchmark_items(benchmark_df: DataFrame) -> DataFrame:
    """Split each item's `text` into a `question` (the first half of its words) and an `answer` (the rest)."""
    words_df = benchmark_df.select(
        "item_id",
        regexp_extract_all(col("text").cast("string"), lit(WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    return words_df.selectExpr(
        "item_id",
        "array_join(slice(words, 1, (size(words) + 1) div 2), ' ') AS question",
        "array_join(slice(words, (size(words) + 1) div 2 + 1, size(words)), ' ') AS answer",
    )


def find_leaks(
    documents_df: DataFrame,
    items_df: DataFrame,
    min_score: float = 0.4,
    min_overlap: float = 0.6,
    words_per_shard: int = 1_000_000,
    halved: bool = False,
    min_run: int = 50,
    short_anywhere: bool = False,
) -> DataFrame:
    """Return each (`doc_id`, `item_id`) pair where the document contains the item, with `score` and both overlaps.

    `items_df` has the columns `item_id`, `question` and `answer`. An item is retrieved if a passage reaches a
    normalized BM25 score of `min_score` against one of its sections. It counts as leaked if trigrams shared with the
    document cover at least a `min_overlap` fraction of the words in both its question and its answer, or at least
    `min_run` consecutive words. Case and punctuation are ignored. The index is built on the executors in shards of
    about `words_per_shard` words, and a task loads one shard at a time. Each document is read and tokenized once for
    all shards, and sharding does not affect the result.

    Items of one or two words use exact matching instead. They count as leaked if they match a whole line of a
    document or, with `short_anywhere`, if they occur anywhere in it. `select_short_items` returns these items.

    Set `halved` for items from `split_benchmark_items`. Their question/answer boundary is arbitrary, so `min_overlap`
    applies to the whole item.

    Null and blank documents never match, and long documents are not truncated. A null or blank question or answer
    counts as fully matched. Items with no words and rows with a null id are dropped. Duplicate rows produce a single
    result, and empty input produces an empty result.
    """
    texts_df = select_document_texts(documents_df)
    encoded_df = materialize(_encode_items(items_df))
    num_shards = -(
        -(encoded_df.agg(F.sum(size("terms"))).first()[0] or 0) // words_per_shard
    )
    matches_df = texts_df.sparkSession.createDataFrame([], MATCH_SCHEMA)
    if num_shards:
        buffer_size = MAX_BUFFERED_SLICES if num_shards > 1 else 1
        matches_df = _search_index(
            texts_df,
            _build_index_shards(encoded_df, num_shards),
            buffer_size,
            min_score,
            min_overlap,
            halved,
            min_run,
        )
    if not (
        short_items_df := select_short_items(items_df).filter("phrase <> ''")
    ).isEmpty():
        matches_df = matches_df.unionByName(
            _find_exact_matches(texts_df, materialize(short_items_df), short_anywhere)
        )
    best_match = F.max(struct("score", "question_overlap", "answer_overlap")).alias(
        "best"
    )
    return (
        matches_df.groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )


def select_short_items(items_df: DataFrame) -> DataFrame:
    """Return the `item_id` and normalized `phrase` of items too short for retrieval. Empty phrases never match."""
    words = _tokenize(concat_ws(" ", "question", "answer"))
    short_items_df = items_df.filter(
        col("item_id").isNotNull() & (size(words) < NGRAM_WORDS)
    )
    return short_items_df.select(
        col("item_id").cast("long"), array_join(words, " ").alias("phrase")
    ).distinct()


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        regexp_replace(lower(text), r"[^\pL\pN\x20\x09-\x0D]", ""), lit(WORD_PATTERN), 0
    )


def _find_exact_matches(
    texts_df: DataFrame, short_items_df: DataFrame, match_anywhere: bool
) -> DataFrame:
    if match_anywhere:
        words_df = texts_df.select("doc_id", _tokenize(col("text")).alias("words"))
        phrases_expr = "array_union(words, transform(words, (word, at) -> concat(word, ' ', get(words, at + 1))))"
        phrases_df = words_df.selectExpr("doc_id", f"explode({phrases_expr}) AS phrase")
    else:
        lines_df = texts_df.select(
            "doc_id", explode(split("text", r"[\n\r]")).alias("line")
        )
        phrases_df = lines_df.select(
            "doc_id", array_join(_tokenize(col("line")), " ").alias("phrase")
        )
    matches_df = lookup_join(phrases_df, short_items_df, ["phrase"])
    return matches_df.selectExpr(
        "doc_id",
        "item_id",
        "1D AS score",
        "1D AS question_overlap",
        "1D AS answer_overlap",
    )


def _encode_items(items_df: DataFrame) -> DataFrame:
    """Encode each distinct item as an `entry` key and hashed `terms`. The first `n_asked` terms are the question."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"]).normalized()
            question_lengths = (
                Words.of(batch["question"]).normalized().counts.astype(np.int64)
            )
            terms = to_list_array(words.hashes().view(np.int64), words.counts)
            yield pa.record_batch(
                {
                    "entry": batch["entry"],
                    "item_id": batch["item_id"],
                    "n_asked": question_lengths,
                    "terms": terms,
                }
            )

    texts_df = items_df.filter("item_id IS NOT NULL").selectExpr(
        "cast(item_id AS bigint) AS item_id",
        "cast(question AS string)",
        "concat_ws(' ', question, answer) AS text",
    )
    entries_df = texts_df.distinct().withColumn(
        "entry", xxhash64("item_id", "question", "text")
    )
    encoded_df = entries_df.mapInArrow(
        encode_batches, "entry long, item_id long, n_asked long, terms array<long>"
    )
    return encoded_df.filter(size("terms") >= NGRAM_WORDS)


def _build_postings(encoded_df: DataFrame) -> DataFrame:
    """Compute the normalized BM25 `weight` per (`entry`, `section`, `term`), using statistics over all items."""
    sections_df = encoded_df.selectExpr(
        "entry", "terms", f"ceil(size(terms) / {SECTION_WORDS}) AS n"
    ).selectExpr(
        "entry",
        "posexplode(transform(sequence(0, n - 1), i -> slice(terms, i * size(terms) div n + 1,"
        " (i + 1) * size(terms) div n - i * size(terms) div n))) AS (section, terms)",
    )
    num_sections, mean_length = sections_df.agg(
        count("*"), coalesce(avg(size("terms")), lit(1.0))
    ).first()
    terms_df = sections_df.select(
        "entry",
        "section",
        size("terms").alias("length"),
        explode("terms").alias("term"),
    )
    tf_df = terms_df.groupBy("entry", "section", "length", "term").agg(
        count("*").alias("tf")
    )
    idf_df = tf_df.groupBy("term").agg(
        log1p((num_sections - count("*") + 0.5) / (count("*") + 0.5)).alias("idf")
    )
    bm25_score = expr(
        f"idf * tf * {K1 + 1} / (tf + {K1} * ({1 - B} + {B} * length / {mean_length}D))"
    )
    scored_df = lookup_join(tf_df, idf_df, ["term"]).withColumn("score", bm25_score)
    return scored_df.selectExpr(
        "entry",
        "section",
        "term",
        "score / sum(score) OVER (PARTITION BY entry, section) AS weight",
    )


def _build_index_shards(
    encoded_df: DataFrame, num_shards: int
) -> Callable[[], Iterable[Shard]]:
    """Write the index shards to shared storage and return a function that tasks call to iterate over them.

    A single shard is broadcast, since its size is bounded by the per-shard word limit. With multiple shards, tasks read
    the shard files directly.
    """

    def build_shard(items: pa.Table, postings: pa.Table) -> pa.Table:
        return pa.table({"packed": [Shard.of(items, postings).packed()]})

    def load_shards() -> Iterator[Shard]:
        for filesystem, path in map(filesystems.locate, paths):
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                yield from map(Shard.unpacked, file.read()["packed"].to_pylist())

    spark = encoded_df.sparkSession
    shard_id = pmod("entry", lit(num_shards))
    input_dfs = encoded_df, materialize(_build_postings(encoded_df))
    grouped_items, grouped_postings = (
        df.withColumn("shard", shard_id).groupBy("shard") for df in input_dfs
    )
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "1"):
        shards_df = materialize(
            grouped_items.cogroup(grouped_postings).applyInArrow(
                build_shard, "packed binary"
            )
        )
    if num_shards == 1:
        broadcast_shard = spark.sparkContext.broadcast(
            Shard.unpacked(shards_df.first()["packed"])
        )
        return lambda: [broadcast_shard.value]
    filesystems = FileSystems(spark)
    paths = list(map(unquote, shards_df.inputFiles()))
    return load_shards


def _search_index(
    texts_df: DataFrame,
    load_shards: Callable[[], Iterable[Shard]],
    buffer_size: int,
    min_score: float,
    min_overlap: float,
    halved: bool,
    min_run: int,
) -> DataFrame:
    column_names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]

    def find_matches(shard: Shard, docs: Tokenized) -> Iterator[tuple]:
        for (
            doc_id,
            item_id,
            score,
            longest_run,
            total_overlap,
            *overlaps,
        ) in shard.retrieve(docs, min_score):
            if (
                total_overlap if halved else min(overlaps)
            ) >= min_overlap or longest_run >= min_run:
                yield doc_id, item_id, score, *overlaps

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = map(Tokenized.of, slice_text_batches(batches))
        while buffer := list(islice(slices, buffer_size)):
            for matches in filter(
                None,
                (
                    list(find_matches(shard, docs))
                    for shard in load_shards()
                    for docs in buffer
                ),
            ):
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*matches, strict=True)],
                    column_names,
                )

    return texts_df.mapInArrow(search_partition, MATCH_SCHEMA)


def _split_passages(
    words: Words, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's document index, and the distinct (passage, indexed term) pairs sorted by passage."""
    passage_counts = np.maximum(-(-words.counts // SECTION_WORDS) - 1, 1)
    positions = np.flatnonzero(terms >= 0)
    doc_indices = words.owners[positions]
    first_passage = (np.cumsum(passage_counts) - passage_counts)[doc_indices]
    stride_index = (positions - words.bounds[doc_indices]) // SECTION_WORDS
    passage_ids = first_passage + np.stack(
        [
            np.maximum(stride_index - 1, 0),
            np.minimum(stride_index, passage_counts[doc_indices] - 1),
        ]
    )
    pairs = distinct(((passage_ids << 32) | terms[positions]).ravel())
    return (
        np.repeat(np.arange(len(passage_counts)), passage_counts),
        pairs >> 32,
        pairs & 0xFFFFFFFF,
    )


def _compute_overlaps(
    item_ngrams: np.ndarray, question_length: int, doc_ngrams: np.ndarray
) -> tuple[int, float, float, float]:
    """Measure how much of an item is covered by `doc_ngrams`, which must be sorted.

    Return the longest matching run in words, then the fraction of words covered in the item, question and answer.
    """
    matched = (
        doc_ngrams[
            np.minimum(np.searchsorted(doc_ngrams, item_ngrams), len(doc_ngrams) - 1)
        ]
        == item_ngrams
    )
    covered = np.convolve(matched, np.ones(NGRAM_WORDS)) > 0
    question_overlap, answer_overlap = (
        float(part.mean()) if len(part) else 1.0
        for part in (covered[:question_length], covered[question_length:])
    )
    mismatches = np.flatnonzero(~np.pad(matched, 1))
    return (
        int(np.diff(mismatches).max()) + NGRAM_WORDS - 2,
        float(covered.mean()),
        question_overlap,
        answer_overlap,
    )
