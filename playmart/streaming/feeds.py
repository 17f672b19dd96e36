"""Streaming source for raw files. Spark's built-in file source lists files on the driver and skips hidden ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playmart.functions.times import truncated_div
from playmart.operators.numbering import with_row_number
from playmart.schemas import Table
from playmart.session import stored
from playmart.sources.files import LISTING_SCHEMA, list_files, read_lines
from playmart.sources.warehouse import Warehouse


class FileFeed:
    """Streams the files that land under a prefix, by reading a manifest table that `discover` populates."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        prefix: str,
        files_per_batch: int | None = None,
    ):
        self._warehouse = warehouse
        self._prefix = prefix
        self._files_per_batch = files_per_batch
        self._table = Table(f"{name}_feed", {**LISTING_SCHEMA, "generation": "int"})
        self._generation = warehouse.generation
        warehouse.create(self._table)

    def discover(self) -> int:
        """Register the files not yet seen since the last warehouse reset, and return their count."""
        listing_df = list_files(self._warehouse.spark, self._prefix, missing_ok=True)
        seen_df = self._current(self._warehouse.read(self._table))
        with stored(
            listing_df.join(seen_df, "path", "left_anti").withColumn(
                "generation", lit(self._generation)
            )
        ) as new_df:
            if file_count := new_df.count():
                self._warehouse.append(
                    self._table, self._in_batches(new_df, file_count)
                )
        return file_count

    def lines(self) -> DataFrame:
        """Return a stream of (path, line_no, record) rows from all files registered now or later."""
        spark = self._warehouse.spark
        options = {"maxFilesPerTrigger": 1} if self._files_per_batch else {}
        manifest_df = spark.readStream.options(**options).table(
            self._warehouse.sql_name(self._table)
        )
        return read_lines(spark, self._current(manifest_df))

    def _current(self, files_df: DataFrame) -> DataFrame:
        return files_df.filter(col("generation") == self._generation)

    def _in_batches(self, files_df: DataFrame, file_count: int) -> DataFrame:
        """Repartition the listing by batch. Each partition becomes one manifest file, and so one micro-batch."""
        if not (batch_size := self._files_per_batch):
            return files_df
        batch_id = truncated_div(col("number") - 1, batch_size).cast("int")
        return with_row_number(
            files_df, "number", ["modified", "path"]
        ).repartitionById(-(-file_count // batch_size), batch_id)
