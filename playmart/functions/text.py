"""String expressions for names, titles, paths and user agents."""

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lower,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)


def full_name(first_name: str, last_name: str) -> Column:
    """Concatenate the first and last name without a separator. Return null if either is null."""
    return concat(first_name, last_name)


def parent_dir(path: str) -> Column:
    """Return the part of a path before its last slash, or an empty string if it has no slash."""
    return regexp_extract(path, r"(?s)^(.*)/", 1)


def with_normalized_text(df: DataFrame, source_columns: Mapping[str, str]) -> DataFrame:
    """Add NFC-normalized, lowercase copies of text columns, with whitespace collapsed and trimmed.

    `source_columns` maps each output column to its source column. Spark has no built-in Unicode normalization, but
    text below the first combining mark (U+0300) is already in NFC, so only the other rows go through the pandas UDF.
    """

    @pandas_udf("string")
    def normalize_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    def clean_text(text: Column) -> Column:
        return trim(regexp_replace(lower(text), r"[ \t\r\n]+", " "))

    may_need_nfc = concat_ws("", *source_columns.values()).rlike(r"[^\x00-\u02ff]")
    native_df = df.where(~may_need_nfc).withColumns(
        {name: clean_text(col(source)) for name, source in source_columns.items()}
    )
    udf_df = df.where(may_need_nfc).withColumns(
        {
            name: clean_text(normalize_nfc(source))
            for name, source in source_columns.items()
        }
    )
    return native_df.unionByName(udf_df)


def user_agent_product(user_agent: str) -> Column:
    """Extract the product name, e.g. `Name` from `Name/1.2 (System 9; arm)`."""
    return substring_index(translate(user_agent, '"', ""), "/", 1)


def user_agent_platform(user_agent: str) -> Column:
    """Extract the platform, e.g. `System` from `Name/1.2 (System 9; arm)`, or null if there is no parenthesis."""
    return when(
        col(user_agent).contains("("),
        regexp_extract(translate(user_agent, '"', ""), r"\(([^ ;)]*)", 1),
    )
