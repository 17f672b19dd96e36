"""List raw files under a prefix and read them as rows of (path, line_no, record).

Both listing and reading run on executors, so the driver never holds a list of paths. A prefix is a directory or a
file, and may end in `*`. Unlike Spark's built-in readers, these functions include names that start with `_` or `.`,
except for marker files such as `_SUCCESS`.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.functions.numbers import total
from playmart.operators.frames import create_literal_df, union_all
from playmart.operators.joins import lookup_join
from playmart.session import materialize
from playmart.sources.filesystem import CODECS, ENTRY_SCHEMA, LINE_SCHEMA, FileSystems
from playmart.sources.storage import StoragePath

# Schema of a file listing. `modified` is in nanoseconds since the Unix epoch.
LISTING_SCHEMA = {"path": "string", "size": "bigint", "modified": "bigint"}
FOLDERS_PER_TASK = 1_000
# Estimated cost of opening a file, used when assigning files to tasks. It keeps a catalog with one record per file
# from being loaded by too many tasks, each of which would write a tiny Parquet file.
OPEN_COST_BYTES = 8 << 10
MIN_SPLIT_BYTES = 1 << 20

# A path prefix or a file listing DataFrame.
FileSource = str | DataFrame


def list_files(spark: SparkSession, prefix: str, missing_ok: bool = False) -> DataFrame:
    """Recursively list the `path`, `size` and `modified` time of every data file under a prefix.

    Each iteration distributes the pending directories across tasks and materializes the results to shared storage.
    Only the number of pending directories is returned to the driver.
    """
    base_dir, _, name_prefix = (
        prefix[:-1].rpartition("/") if prefix.endswith("*") else (prefix, "", "")
    )
    root = StoragePath(spark, base_dir or ".")
    filesystems = FileSystems(spark)
    if not root.exists():
        if missing_ok:
            return create_literal_df(spark, LISTING_SCHEMA, [])
        raise FileNotFoundError(f"Nothing lies under {prefix}")
    dirs_df = create_literal_df(
        spark, {"path": "string", "stem": "string"}, [(str(root), name_prefix)]
    )
    list_entries = (
        filesystems.entries if root.is_folder() else filesystems.single_entries
    )
    listing_dfs = []
    while True:
        listing_dfs.append(
            materialize(
                dirs_df.mapInArrow(list_entries, from_arrow_schema(ENTRY_SCHEMA))
            )
        )
        pending_df = listing_dfs[-1].where("is_folder").selectExpr("path", "'' AS stem")
        if not (count := pending_df.count()):
            return union_all(listing_dfs).where("NOT is_folder").select(*LISTING_SCHEMA)
        dirs_df = pending_df.repartition(
            max(
                min(count, spark.sparkContext.defaultParallelism),
                count // FOLDERS_PER_TASK,
            )
        )


def repartition_by_size(files: DataFrame) -> DataFrame:
    """Repartition a materialized file listing, choosing the partition count from the total file `size`."""
    return files.repartition(_plan_read_tasks(files)[0])


def with_digests(files: DataFrame) -> DataFrame:
    """Add a `digest` column with each file's content hash to a materialized file listing."""
    schema = f"{files.schema.toDDL()}, digest string"
    return repartition_by_size(files).mapInArrow(
        FileSystems(files.sparkSession).digests, schema
    )


def read_whole_files(spark: SparkSession, files: FileSource) -> DataFrame:
    """Read each file as a single record, regardless of its line count."""
    listing_df = repartition_by_size(
        _resolve_files(spark, files).select("path", "size")
    )
    contents_df = listing_df.mapInArrow(
        FileSystems(spark).contents, "path string, size long, record binary"
    )
    return contents_df.selectExpr("path", "1L AS line_no", "string(record) AS record")


def read_lines(spark: SparkSession, files: FileSource) -> DataFrame:
    """Read one record per line of each file. A streaming file listing produces a streaming DataFrame.

    Large uncompressed files are split across tasks, and `line_no` is null after a file's first split.
    """
    lines_df = _read_lines_by_split(_resolve_files(spark, files))
    return lines_df.selectExpr(
        "path", "if(start = 0, number, NULL) AS line_no", "record"
    )


def read_numbered_lines(spark: SparkSession, files: FileSource) -> DataFrame:
    """Like `read_lines`, but always populate `line_no`, at the cost of materializing the lines to shared storage.

    Lines are numbered within each split, then offset by the line count of the file's preceding splits.
    """
    lines_df = materialize(_read_lines_by_split(_resolve_files(spark, files)))
    line_offset = F.sum("count").over(
        Window.partitionBy("path").orderBy("start")
    ) - col("count")
    offsets_df = materialize(
        lines_df.groupBy("path", "start")
        .count()
        .select("path", "start", line_offset.alias("shift"))
    )
    return lookup_join(lines_df, offsets_df, ["path", "start"]).selectExpr(
        "path", "number + shift AS line_no", "record"
    )


def _resolve_files(spark: SparkSession, files: FileSource) -> DataFrame:
    return list_files(spark, files) if isinstance(files, str) else files


def _plan_read_tasks(files: DataFrame) -> tuple[int, int]:
    """Return the task count and target bytes per task. Streaming input can't be sized up front, so it uses defaults."""
    spark = files.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if files.isStreaming:
        return parallelism, max_partition_bytes
    [total_bytes] = files.agg(
        total(col("size") + min(OPEN_COST_BYTES, max_partition_bytes))
    ).first()
    bytes_per_task = min(
        max_partition_bytes, max(MIN_SPLIT_BYTES, -(-total_bytes // parallelism))
    )
    return max(1, -(-total_bytes // bytes_per_task)), bytes_per_task


def _read_lines_by_split(files: DataFrame) -> DataFrame:
    num_tasks, bytes_per_task = _plan_read_tasks(files)
    # Use equal-sized splits, rounding the count so that a small remainder doesn't add one. Compressed files are read
    # as a single unbounded split because their decompressed size is unknown.
    is_compressed = substring_index("path", ".", -1).isin(*CODECS)
    num_splits = when(is_compressed, 1).otherwise(
        greatest(F.round(col("size") / bytes_per_task), lit(1))
    )
    split_size = ceil(col("size") / num_splits)
    starts_df = files.where("size > 0").withColumn(
        "start", explode(sequence(lit(0), col("size") - 1, split_size))
    )
    end = when(is_compressed, 2**63 - 1).otherwise(
        least(col("start") + split_size, "size")
    )
    splits_df = starts_df.select("path", "start", end.alias("end"))
    split_hash = xxhash64("path", "start")
    # Range partitioning balances the number of splits per task. Round-robin runs independently in each partition of
    # the listing, so a few large splits could land on the same task and cause skew.
    splits_df = (
        splits_df.repartition(num_tasks)
        if files.isStreaming
        else splits_df.repartitionByRange(num_tasks, split_hash)
    )
    lines_df = splits_df.mapInArrow(
        FileSystems(files.sparkSession).lines, from_arrow_schema(LINE_SCHEMA)
    )
    return lines_df.withColumn("record", col("record").cast("string"))
