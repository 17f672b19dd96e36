"""Mine collocations: phrases whose parts usually co-occur, such as names, terms and fixed expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    get,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
)

from playmart.llm.phrase_counts import count_phrases, join_subphrases
from playmart.operators.frames import union_all
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_n_per_group
from playmart.session import materialize

# Punctuation and line breaks that act as phrase boundaries.
PHRASE_BREAK_PATTERN = r"[.,;:!?\x0A-\x0D]"
UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
RANKING_SALT_BUCKETS = 256


def mine_collocations(
    documents: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    subsumption_percent: int = 80,
) -> DataFrame:
    """Return, per `lang`, each `phrase` of 2 to `max_words` words that occurs `a` >= `min_count` times in `text`.

    `score` is the minimum Dice coefficient over all two-way splits of the phrase, in millionths and rounded down. `l`
    and `r` are the counts of that split's left and right parts; ties go to the first split. `n` is the language's total
    word count. A phrase is dropped if a longer phrase containing it accounts for at least `subsumption_percent` of its
    occurrences.

    A-Z are lowercased. A null `lang` becomes `und`, null text is treated as empty, duplicate rows are counted
    separately, and text is never truncated. Empty input returns no rows. No other columns are read.
    """
    if max_words < 2:
        raise ValueError("A collocation has at least two words")
    texts = documents.select(
        lit(None).cast("long").alias("doc_id"),
        coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("group"),
        lit(True).alias("counted"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    phrase_counts = count_phrases(texts, max_words, min_count, PHRASE_BREAK_PATTERN)
    levels = _decode_phrases(phrase_counts.levels)
    pruned_levels = [
        _drop_subsumed_phrases(level, next_level, subsumption_percent)
        for level, next_level in zip(levels, levels[1:], strict=False)
    ]
    scored = union_all([*pruned_levels, levels[-1]]).select(
        "group", "text", "count", _min_split_score().alias("cut")
    )
    word_totals = materialize(
        phrase_counts.blocks.groupBy("group").agg(F.sum("n_words").alias("n"))
    )
    return lookup_join(
        scored, word_totals, ["group"], spread_by=["text"], heat_from=levels[0]
    ).selectExpr(
        "group AS lang",
        "text AS phrase",
        "count AS a",
        "cut.l",
        "cut.r",
        "n",
        "cut.score",
    )


def select_top_collocations(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` collocations per language by score, then frequency, then phrase, with a 1-based `rank`.

    Ranks within salted buckets first, so that no single task has to process all of a language's phrases.
    """
    order = [desc("score"), desc("a"), asc("phrase")]
    salted = collocations.withColumn(
        "salt", pmod(F.hash("phrase"), lit(RANKING_SALT_BUCKETS))
    )
    ranked = top_n_per_group(
        top_n_per_group(salted, ["lang", "salt"], order, top_n), ["lang"], order, top_n
    )
    return ranked.select(
        "lang",
        col("position").cast("long").alias("rank"),
        *collocations.drop("lang").columns,
    )


def _decode_phrases(levels: list[DataFrame]) -> list[DataFrame]:
    """Return the phrases of two or more words with their `text` and the counts of all their prefixes and suffixes."""
    base_columns = ["id", "count", "prefix", "word"]
    previous_level = levels[0].selectExpr(
        *base_columns,
        "0L AS suffix",
        "group",
        "text",
        "text AS last",
        "array(count) AS firsts",
        "array(count) AS rests",
    )
    decoded_levels = []
    for level in levels[1:]:
        joined = join_subphrases(level, previous_level).selectExpr(
            *base_columns,
            "suffix",
            "head.group",
            "concat(head.text, ' ', tail.last) AS text",
            "tail.last",
            "array_append(head.firsts, count) AS firsts",
            "array_prepend(tail.rests, count) AS rests",
        )
        decoded_levels.append(previous_level := materialize(joined))
    return decoded_levels


def _drop_subsumed_phrases(
    phrases: DataFrame, extensions: DataFrame, subsumption_percent: int
) -> DataFrame:
    """Drop phrases for which a one-word extension accounts for at least `subsumption_percent` of the occurrences.

    Checking these is sufficient: any longer phrase contains a one-word extension and cannot be more frequent than it.
    """
    subphrases = extensions.select(
        explode(array("prefix", "suffix")).alias("id"), "count"
    )
    max_extension_counts = subphrases.groupBy("id").agg(
        F.max("count").cast("decimal(20)").alias("cover")
    )
    is_subsumed = (
        col("cover") * 100 >= col("count").cast("decimal(20)") * subsumption_percent
    )
    return (
        phrases.join(max_extension_counts, "id", "left")
        .filter(col("cover").isNull() | ~is_subsumed)
        .drop("cover")
    )


def _min_split_score() -> Column:
    def score_split(split_at: Column) -> Column:
        left_count = get("firsts", split_at - 1)
        right_count = get("rests", split_at)
        numerator = col("count").cast("decimal(20)") * (2 * SCORE_SCALE)
        score = call_function(
            "div", numerator, left_count.cast("decimal(20)") + right_count
        )
        return struct(
            score.alias("score"),
            split_at.alias("words"),
            left_count.alias("l"),
            right_count.alias("r"),
        )

    return array_min(transform(sequence(lit(1), size("firsts") - 1), score_split))
