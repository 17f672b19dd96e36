"""Queries that run the corpus operators on the tables in a folder, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from playmart.llm import decontamination, mixing, privacy
from playmart.llm.collocations import select_top_collocations, mine_collocations
from playmart.llm.embedding_dedup import near_duplicates
from playmart.llm.html_text import extract_text
from playmart.llm.jaccard_join import cluster_near_duplicates
from playmart.llm.quality import score_quality
from playmart.llm.substring_dedup import remove_duplicate_substrings
from playmart.llm.suffix_tree import fit_suffix_tree
from playmart.llm.tables import read_table
from playmart.llm.url_filter import SiteRule, classify_urls, mine_rules
from playmart.session import materialize

SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
REPORTED_COLLOCATIONS = 2000


def held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set, whose labels are reserved for model evaluation."""
    return crc32(doc_id.cast("string")) % 4 == 2


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~held_out(col("doc_id")))


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    return decontamination.split_benchmark_items(read_table(spark, folder, "benchmark"))


def mix_plan(doc_sizes: DataFrame) -> DataFrame:
    return mixing.plan_mix(
        doc_sizes,
        mixing.assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS),
        [MIX_BUDGET],
        MAX_REPEATS,
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked. Rules are mined from the pages labelled as low quality or toxic."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels").selectExpr(
        "doc_id AS page_id", "quality = 0 OR toxic = 1 AS bad"
    )
    return classify_urls(pages, SITE_RULES, mine_rules(pages.join(labels, "page_id")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    return extract_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored = score_quality(
        read_table(spark, folder, "documents"), training_labels(spark, folder)
    )
    predicted = col("kept").cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out(col("doc_id")).alias("held_out"),
        "score",
        predicted,
        "strength",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of earlier 20-word passages; return each document's removed word count and a hash of the rest."""
    deduplicated = remove_duplicate_substrings(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document is `contaminated`, the benchmark items it contains and their highest score."""
    documents = read_table(spark, folder, "documents")
    leaks = decontamination.find_leaks(
        documents, benchmark_items(spark, folder), halved=True
    )
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        sort_array(collect_list("item_id")).alias("items"), F.max("score").alias("best")
    )
    return (
        documents.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "array_join(coalesce(cast(items AS array<string>), array()), ',') AS items",
            "coalesce(best, 0D) AS score",
        )
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix 1.5 times the size of the corpus."""
    doc_sizes = materialize(
        mixing.count_document_words(read_table(spark, folder, "documents"))
    )
    sampled_words = (col("copies") * col("row.size")).alias("taken")
    mixed = mixing.apply_mix(doc_sizes, mix_plan(doc_sizes))
    return mixed.select(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "row.source",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by kind, a hash of its entity offsets, and the offsets of all spans to mask."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return privacy.sanitise(documents, privacy.find_revealing_terms(documents)).select(
        "row.doc_id",
        *(count_spans(kind.name) for kind in privacy.ENTITY_TYPES),
        sha2(
            serialize_spans(F.filter("spans", lambda span: span["kind"] != "term")), 256
        ).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        count_spans("term"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster at a cosine similarity threshold of 0.9."""
    return near_duplicates(read_table(spark, folder, "embeddings"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on 6/7 of the documents."""
    tree = fit_suffix_tree(
        read_table(spark, folder, "documents"),
        crc32(col("doc_id").cast("string")) % 7 != 2,
    )
    return tree.scores().select(
        "doc_id",
        (~col("trained_on")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "mean_depth",
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's 2,000 most cohesive phrases of two to four words that occur at least 30 times."""
    return select_top_collocations(
        mine_collocations(read_table(spark, folder, "documents")), REPORTED_COLLOCATIONS
    )
