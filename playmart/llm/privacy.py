"""Redact personally identifiable information (PII) and the terms that could re-identify it.

Regular expressions detect the protected entities: email addresses, IP addresses, card numbers and phone numbers.
Masking them is not enough if another term, such as a rare name, identifies an entity. The information that a term t
discloses about an entity c is their pointwise mutual information (PMI), log(p(c | t) / p(c)), and the information
content of c is -log p(c). A term that discloses nearly all of it is generalised or redacted wherever it occurs (Sánchez
and Batet, "C-sanitized: a privacy model for document redaction and sanitization", 2016). All probabilities are relative
document frequencies in the corpus.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_prepend,
    array_remove,
    array_repeat,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    log2,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from playmart.operators.joins import lookup_join, skew_join
from playmart.session import materialize, get_shuffle_partitions

LETTER_CLASS = r"\p{L}\p{M}"
CHUNK_CHARS = 256
TERM_FILTER_SLOTS = 1 << 22
ENTITIES_PER_BLOCK = 64
REDACTION_PLACEHOLDER = "<REDACTED>"
OCTET_PATTERN = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"


class EntityType(NamedTuple):
    """A type of PII entity. `clue` is a regex that prefilters texts; `identity` normalises a match to canonical form."""

    name: str
    clue: str
    pattern: str
    valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    weighted_digits = transform(
        regexp_extract_all(reverse(digits), lit("."), 0), weight_digit
    )
    return (
        aggregate(weighted_digits, lit(0), lambda total, digit: total + digit) % 10 == 0
    )


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching time linear and stack depth
# constant on long character runs.
ENTITY_TYPES = (
    EntityType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        lower,
    ),
    EntityType(
        "ip",
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}$"),
        lambda value: value,
    ),
    EntityType(
        "card",
        "[0-9]",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        lambda value: when(
            length(_extract_digits(value)) <= 19, _passes_luhn(_extract_digits(value))
        ).otherwise(False),
        _extract_digits,
    ),
    EntityType(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
        _extract_digits,
    ),
)


def find_revealing_terms(
    documents: DataFrame, strictness: float = 1.02, min_texts: int = 3
) -> DataFrame:
    """Return each lower-case `term` that reveals an entity, with its `disclosure`: PMI over information content.

    A term co-occurs with an entity if a document contains both, at any distance. It is revealing if they co-occur in at
    least `min_texts` distinct texts and its disclosure is at least 1 / `strictness`. An entity that occurs in every
    document carries no information, so no term reveals it. Words that occur only inside email addresses are masked
    with the address and are excluded. Null texts count as documents without terms.

    Term-entity pairs are pruned using an upper bound on disclosure, derived from their document frequencies. The
    entities of a text are split into blocks of similar frequency, so that a text with many of them, such as a
    directory, is processed by several tasks.
    """
    texts = documents.select(_text_or_empty(col("text")).alias("text"))
    total, text = texts.count(), col("text")
    entity_keys = array_distinct(_extract_entities(text, _entity_key))
    distinct_texts = (
        texts.filter(size(entity_keys) > 0)
        .groupBy("text")
        .agg(count("*").alias("copies"))
    )
    pii_texts = materialize(
        distinct_texts.withColumns(
            {"holder": monotonically_increasing_id(), "entities": entity_keys}
        )
    )
    with_recurring = pii_texts.drop("entities").join(
        _find_recurring_entities(pii_texts, total, min_texts), "holder"
    )
    tokenized = materialize(
        with_recurring.select(
            "holder", "copies", "entities", _extract_terms(text).alias("terms")
        )
    )

    def compute_disclosure(joint_count: Column, term_count: Column) -> Column:
        information_content = log(total / col("with_entity"))
        return (
            log(joint_count / term_count) + information_content
        ) / information_content

    def can_reach_threshold(term: Column) -> Column:
        return (
            compute_disclosure(
                least("with_entity", term["with_term"]), term["with_term"]
            )
            >= 1 / strictness
        )

    postings = tokenized.select("holder", explode("terms").alias("term"))
    candidates = materialize(
        postings.groupBy("term")
        .count()
        .filter(col("count") >= min_texts)
        .select("term")
    )
    term_counts = (
        _prefilter_terms(texts, candidates)
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    frequencies = materialize(
        term_counts.join(
            _count_email_only_terms(pii_texts), ["term", "with_term"], "left_anti"
        )
    )
    postings_by_text = skew_join(postings, frequencies, ["term"]).groupBy("holder")
    terms = postings_by_text.agg(
        collect_list(struct("term", "with_term")).alias("terms")
    )
    blocks = _entity_blocks(
        tokenized.drop("terms").join(terms, "holder"), can_reach_threshold
    )
    mentions = blocks.select("copies", "terms", inline("entities"))
    pairs = mentions.select(
        "copies",
        "entity",
        "with_entity",
        inline(F.filter("terms", can_reach_threshold)),
    )
    cooccurrences = pairs.groupBy("entity", "with_entity", "term", "with_term").agg(
        F.sum("copies").alias("both"), count("*").alias("texts")
    )
    max_disclosure = F.max(compute_disclosure(col("both"), col("with_term"))).alias(
        "disclosure"
    )
    term_disclosures = (
        cooccurrences.filter(col("texts") >= min_texts)
        .groupBy("term")
        .agg(max_disclosure)
    )
    return materialize(term_disclosures.filter(col("disclosure") >= 1 / strictness))


def sanitise(
    documents: DataFrame, terms: DataFrame, taxonomy: DataFrame | None = None
) -> DataFrame:
    """Return each document as the struct `row`, with its sensitive `spans` and the redacted `text`.

    A span has a `start` and an exclusive `end` in code points, a `kind` and a `replacement`. Spans are sorted by
    start, then in ENTITY_TYPES order, with the kind `term` last. An entity is replaced by a placeholder for its type,
    such as <EMAIL>. A term in `terms` is replaced by the first entry of its `broader` array in `taxonomy` that is not
    itself revealing, or by <REDACTED> if there is none. Overlapping spans of different kinds are masked together, using
    the first span's replacement.

    Null texts have no spans and stay null, and long texts are not truncated. Every input row produces an output row,
    including duplicates, but rows with a null `doc_id` are searched for entities only. Empty input returns no rows.
    """
    texts = documents.select("doc_id", _text_or_empty(col("text")).alias("text"))
    matched_terms = lookup_join(
        _prefilter_terms(texts, terms), _build_replacements(terms, taxonomy), ["term"]
    )
    replacement_map = map_from_entries(collect_set(struct("term", "replacement")))
    rows = documents.select(struct(documents["*"]).alias("row"), "doc_id")
    joined = rows.join(
        materialize(
            matched_terms.groupBy("doc_id").agg(replacement_map.alias("terms"))
        ),
        "doc_id",
        "left",
    )
    with_text = joined.withColumn("text", _text_or_empty(col("row.text")))

    text = col("text")
    type_ranks = {kind.name: rank for rank, kind in enumerate(ENTITY_TYPES)}
    entity_spans = _extract_entities(
        text,
        lambda kind, match: _build_span(
            match, type_ranks[kind.name], kind.name, lit(f"<{kind.name.upper()}>")
        ),
    )
    word_spans = transform(
        _find_matches(text, f"[{LETTER_CLASS}]+"),
        lambda match: _build_span(
            match,
            len(ENTITY_TYPES),
            "term",
            try_element_at("terms", lower(match["value"])),
        ),
    )
    term_spans = when(
        col("terms").isNotNull(),
        F.filter(word_spans, lambda span: span["replacement"].isNotNull()),
    )
    spans = sort_array(concat(entity_spans, coalesce(term_spans, array())))
    with_spans = with_text.select("row", "text", spans.alias("spans"))
    masked = when(size("spans") == 0, col("row.text").cast("string")).otherwise(
        _replace_spans(text, col("spans"))
    )
    return with_spans.select("row", "spans", masked.alias("text"))


def _text_or_empty(text: Column) -> Column:
    return coalesce(text.cast("string"), lit(""))


def _extract_terms(text: Column) -> Column:
    return array_remove(array_distinct(split(lower(text), f"[^{LETTER_CLASS}]+")), "")


def _find_recurring_entities(
    holders: DataFrame, total: int, min_texts: int
) -> DataFrame:
    """Return, per text id `holder`, the `entities` a term could reveal and their document frequency `with_entity`.

    Entities that occur in exactly the same texts are revealed by the same terms, so only one representative is kept.
    """
    mentions = holders.select("holder", "copies", explode("entities").alias("entity"))
    fingerprint = struct(
        *(bit_xor(xxhash64(lit(seed), "holder")) for seed in (0, 1))
    ).alias("places")
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), count("*").alias("texts"), fingerprint
    )
    informative = entity_stats.filter(
        (col("texts") >= min_texts) & (col("with_entity") < total)
    )
    representatives = (
        informative.groupBy("with_entity", "places")
        .agg(F.min("entity").alias("entity"))
        .drop("places")
    )
    mentions_by_text = skew_join(mentions, representatives, ["entity"]).groupBy(
        "holder"
    )
    return mentions_by_text.agg(
        sort_array(collect_list(struct("with_entity", "entity"))).alias("entities")
    )


def _entity_blocks(
    holders: DataFrame, within_reach: Callable[[Column], Column]
) -> DataFrame:
    """Split each text's `entities` into blocks, keeping the `terms` that pass `within_reach` at the block's top frequency."""
    starts = sequence(lit(1), size("entities"), lit(ENTITIES_PER_BLOCK))
    slices = posexplode(
        transform(starts, lambda start: F.slice("entities", start, ENTITIES_PER_BLOCK))
    )
    blocks = holders.select(
        "holder", "copies", "terms", slices.alias("block", "entities")
    )
    with_max_count = blocks.withColumn("with_entity", array_max("entities.with_entity"))
    pruned = with_max_count.select(
        "holder",
        "block",
        "copies",
        "entities",
        F.filter("terms", within_reach).alias("terms"),
    )
    return pruned.repartition(
        get_shuffle_partitions(holders.sparkSession), "holder", "block"
    )


def _count_email_only_terms(holders: DataFrame) -> DataFrame:
    """Count, as `with_term`, the documents in which each `term` occurs only inside email addresses."""
    text = col("text")
    email = next(kind for kind in ENTITY_TYPES if kind.name == "email")
    email_only_terms = array_except(
        _extract_terms(text), _extract_terms(regexp_replace(text, email.pattern, " "))
    )
    terms = holders.filter(text.rlike(email.clue)).select(
        "copies", explode(email_only_terms).alias("term")
    )
    return terms.groupBy("term").agg(F.sum("copies").alias("with_term"))


def _prefilter_terms(texts: DataFrame, target_terms: DataFrame) -> DataFrame:
    """Return one row per text and distinct `term` that may be in `target_terms`. False positives are possible.

    The hash filter has at most TERM_FILTER_SLOTS integers regardless of the number of terms, so it is safe to broadcast.
    """
    slot = pmod(xxhash64("term"), lit(TERM_FILTER_SLOTS)).alias("slot")
    terms = (
        texts.withColumn("term", explode(_extract_terms(col("text"))))
        .drop("text")
        .select("*", slot)
    )
    return terms.join(
        broadcast(target_terms.select(slot).distinct()), "slot", "left_semi"
    ).drop("slot")


def _build_replacements(terms: DataFrame, taxonomy: DataFrame | None) -> DataFrame:
    if taxonomy is None:
        return terms.select("term", lit(REDACTION_PLACEHOLDER).alias("replacement"))
    ancestors = taxonomy.select(
        lower("term").alias("term"), posexplode("broader").alias("step", "broader")
    )
    safe_ancestors = ancestors.dropna().join(
        terms.selectExpr("term AS risky"), lower("broader") == col("risky"), "left_anti"
    )
    nearest_ancestors = safe_ancestors.groupBy("term").agg(
        F.min(struct("step", "broader"))["broader"].alias("broader")
    )
    return terms.join(nearest_ancestors, "term", "left").select(
        "term", coalesce("broader", lit(REDACTION_PLACEHOLDER)).alias("replacement")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per element inside a lambda."""
    return transform(array(value), func)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-empty array of counts in log n steps, doubling the stride each time."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        shifted = F.slice(concat(array_repeat(lit(0), stride), acc), 1, size(acc))
        return zip_with(acc, shifted, combine)

    return _evaluate_once(
        values,
        lambda start: aggregate(
            sequence(lit(0), log2(size(start)).cast("int")), start, scan_step
        ),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of `value` and exclusive `end` offset."""

    def add_end_offsets(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        segment_lengths = transform(
            values, lambda value, i: length(value) + length(get(gaps, i))
        )
        matches = transform(
            _prefix_scan(segment_lengths, lambda left, right: left + right),
            lambda end, i: struct(get(values, i).alias("value"), end.alias("end")),
        )
        return when(size(values) > 0, matches).otherwise(array())

    values = regexp_extract_all(text, lit(pattern), 0)
    return _evaluate_once(
        struct(values.alias("values"), split(text, pattern).alias("gaps")),
        add_end_offsets,
    )


def _extract_entities(
    text: Column, map_match: Callable[[EntityType, Column], Column]
) -> Column:
    """Apply `map_match` to every valid match of every entity type and return the results as one array."""

    def extract_for_type(kind: EntityType) -> Column:
        valid_matches = F.filter(
            _find_matches(text, kind.pattern), lambda match: kind.valid(match["value"])
        )
        return when(
            text.rlike(kind.clue),
            transform(valid_matches, lambda match: map_match(kind, match)),
        ).otherwise(array())

    return when(
        text.rlike("[0-9@]"), concat(*map(extract_for_type, ENTITY_TYPES))
    ).otherwise(array())


def _entity_key(kind: EntityType, match: Column) -> Column:
    return concat(lit(f"{kind.name}:"), kind.identity(match["value"]))


def _build_span(match: Column, rank: int, kind: str, replacement: Column) -> Column:
    return struct(
        (match["end"] - length(match["value"])).alias("start"),
        lit(rank).alias("rank"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        replacement.alias("replacement"),
    )


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Return the substring [`start`, `end`) of a text that has been split into chunks of CHUNK_CHARS characters."""
    first_chunk, last_chunk = (
        (offset / CHUNK_CHARS).cast("int") for offset in (start, end)
    )
    joined_chunks = array_join(
        transform(sequence(first_chunk, last_chunk), lambda i: get(chunks, i)), ""
    )
    return substring(joined_chunks, start % CHUNK_CHARS + 1, end - start)


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace `spans` in `text`. The rest is sliced from chunks, as Spark scans a string from its start to find an offset."""

    def rebuild_text(parts: Column) -> Column:
        """Concatenate unmasked text and replacements. `covered_ends[i]` is the largest end offset before span i."""
        covered_ends = parts["covered"]
        chunks = parts["chunks"]

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = get(covered_ends, i)
            return when(
                span["start"] >= prev_end,
                concat(
                    _substring_from_chunks(chunks, prev_end, span["start"]),
                    span["replacement"],
                ),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            substr(text, element_at(covered_ends, -1) + 1),
        )

    covered_ends = array_prepend(
        _prefix_scan(spans["end"], lambda left, right: greatest(left, right)), 0
    )
    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0)
    return _evaluate_once(
        struct(covered_ends.alias("covered"), chunks.alias("chunks")), rebuild_text
    )
