"""Build a training mix from raw documents: filter, deduplicate, decontaminate, sanitise, mix.

Each stage takes (spark, docs, sf_dir), where `sf_dir` holds the `labels` and `benchmark` tables, and processes only the
previous stage's output. Stages preserve every column of `docs`, whatever its name, and return no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, lit, sequence, size, when

from playmart.llm import mixing, privacy
from playmart.llm.decontamination import find_leaks
from playmart.llm.jaccard_join import drop_near_duplicates
from playmart.llm.quality import score_quality
from playmart.llm.queries import benchmark_items, mix_plan, training_labels
from playmart.llm.tables import read_table
from playmart.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is scored as empty, and long text is not truncated. Rows that share an id are all dropped if any of them
    is rejected. Rows with a null id are kept.
    """
    return _exclude_documents(
        docs, score_quality(docs, training_labels(spark, sf_dir)).filter("NOT kept")
    )


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row per group of exact or near duplicates.

    The lowest id is kept. Long texts are compared in full, blank texts are kept, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that contains a benchmark item.

    Long texts are searched in full, and rows that share an id are dropped together. Null texts and rows with a null id
    are kept.
    """
    return _exclude_documents(
        docs, find_leaks(docs, benchmark_items(spark, sf_dir), halved=True)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the terms that reveal it.

    All rows are kept, including duplicates, and rows with nothing to mask are unchanged. Long texts are masked in full.
    """
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_cols = {"text": col("text"), "n_chars": n_chars}
    masked = privacy.sanitise(docs, privacy.find_revealing_terms(docs))
    return masked.select(
        *(updated_cols.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, numbered from 1 in `epoch`, replacing any existing such column.

    A null source is treated as its own source, null text has zero words, and long text is not truncated. Duplicate rows
    are counted separately.
    """
    sampled = mixing.apply_mix(
        docs.drop("epoch"), mix_plan(materialize(mixing.count_document_words(docs)))
    ).filter("copies > 0")
    return sampled.select(
        "row.*", explode(sequence(lit(1), col("copies").cast("int"))).alias("epoch")
    )


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    excluded_ids = materialize(excluded.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_originals),
    ("decontamination", drop_leaks),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
