"""Spark session setup and shared storage for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ADVISED_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
ROWS_PER_TASK = 250_000
FILE_BYTES_PER_TASK = 16 << 20
PACKED_BYTES_PER_TASK = 16 << 20

# Performance tuning only: results do not depend on these settings or on the session time zone.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for these jobs. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("playmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is accessible to all executors and survives executor loss.

    On a cluster, spark.checkpoint.dir must be set. Only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="playmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/playmart-{purpose}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for fan-out stages that AQE would size from their input alone."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared folder and read them back.

    This truncates lineage in a way that survives executor loss. Unlike a checkpoint, it also gives the optimizer
    accurate size statistics for choosing between broadcast and shuffle joins. Once the result is written, Spark may
    clean up the upstream shuffle files.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "step"))


@contextmanager
def stored(rows: DataFrame, rows_per_file: int | None = None) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the context exits.

    Set `rows_per_file` so that the output of a single task can be read in parallel.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "step")
    try:
        yield _materialize_to_parquet(rows, folder, rows_per_file)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def _materialize_to_parquet(
    rows: DataFrame, folder: str, rows_per_file: int | None = None
) -> DataFrame:
    spark = rows.sparkSession
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        (
            rows.write.option("maxRecordsPerFile", rows_per_file)
            if rows_per_file
            else rows.write
        ).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily limit task size for grouping wide, mostly distinct `rows`, where a task holds its entire input.

    More rows then produce more tasks on both sides of the shuffle, rather than larger ones. Triggers a count of `rows`.
    """
    spark = rows.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(rows.count() / ROWS_PER_TASK)
    )
    max_split_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        FILE_BYTES_PER_TASK,
    )
    with (
        setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)),
        setting(spark, "spark.sql.files.maxPartitionBytes", str(max_split_bytes)),
    ):
        yield


@contextmanager
def unpacking_tasks(rows: DataFrame) -> Iterator[None]:
    """Like `small_tasks`, for `rows` that are shuffled in packed form and then expand to several times that size.

    AQE sees only the packed size and would otherwise coalesce the small partitions into ones that spill.
    """
    spark = rows.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    advisory_bytes = min(
        parse_bytes(spark.conf.get(ADVISED_BYTES_SETTING)), PACKED_BYTES_PER_TASK
    )
    with small_tasks(rows), setting(spark, ADVISED_BYTES_SETTING, str(advisory_bytes)):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
