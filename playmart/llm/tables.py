"""Helpers for reading corpus tables and preparing their text columns."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import translate


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id and replacing null text with an empty string."""
    texts = documents.selectExpr(
        "cast(doc_id AS bigint) AS doc_id", "coalesce(cast(text AS string), '') AS text"
    )
    return texts.filter("doc_id IS NOT NULL")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
