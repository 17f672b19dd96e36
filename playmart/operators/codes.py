"""Dictionary encoding of long, frequently repeated strings to reduce shuffle size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    monotonically_increasing_id,
    octet_length,
    when,
)

from playmart.session import materialize

MAX_CODES = 1 << 16
MAX_TEXT_BYTES = 256


@dataclass(frozen=True)
class Codebook:
    """A dictionary of codes for the most frequent strings in a set of columns.

    Other strings are left as they are, so encoding is lossless. Two encoded rows are equal if and only if the
    original rows are.
    """

    entries: DataFrame

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Codebook":
        """Build a codebook from the most frequent strings in `columns`, capped at MAX_CODES because it is broadcast."""
        strings_df = df.select(explode(array(*columns)).alias("_text"))
        strings_df = strings_df.filter(octet_length("_text") <= MAX_TEXT_BYTES)
        frequent_df = (
            strings_df.groupBy("_text")
            .count()
            .filter("count > 1")
            .orderBy(desc("count"), "_text")
            .limit(MAX_CODES)
        )
        return cls(
            materialize(
                frequent_df.select(
                    "_text", monotonically_increasing_id().alias("_code")
                )
            )
        )

    def shorten(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Encode `columns`: add a `code_column` for each, and set strings that have a code to null."""
        for name in columns:
            joined_df = df.join(
                broadcast(self.entries), col(name) == col("_text"), "left"
            )
            unencoded_value = when(isnull("_code"), col(name))
            df = (
                joined_df.withColumn(name, unencoded_value)
                .withColumnRenamed("_code", code_column(name))
                .drop("_text")
            )
        return df

    def restore(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        for name in columns:
            joined_df = df.join(
                broadcast(self.entries), col(code_column(name)) == col("_code"), "left"
            )
            df = joined_df.withColumn(name, coalesce("_text", name)).drop(
                "_text", "_code", code_column(name)
            )
        return df


def code_column(name: str) -> str:
    return f"_{name}_code"
