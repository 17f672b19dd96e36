"""Collect stage-level I/O and shuffle metrics from the SparkContext status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    rows_read: int
    rows_written: int
    rows_shuffled: int
    bytes_shuffled: int


def _collect_stage_metrics(
    spark: SparkSession, after_stage_id: int, most: int | None = None
) -> dict[int, StageMetrics]:
    sc, metrics = spark.sparkContext._jsc.sc(), {}
    sc.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages_desc = (
        sc.statusStore().stageList(None, False, False, no_quantiles, None).iterator()
    )
    while (
        len(metrics) != most
        and stages_desc.hasNext()
        and (stage := stages_desc.next()).stageId() > after_stage_id
    ):
        row_counts = (
            stage.inputRecords(),
            stage.outputRecords(),
            stage.shuffleWriteRecords(),
        )
        metrics[stage.stageId()] = StageMetrics(
            stage.numCompleteTasks(), *row_counts, stage.shuffleWriteBytes()
        )
    return metrics


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with the metrics of the stages run inside the block."""
    last_stage_id = max(_collect_stage_metrics(spark, -1, most=1), default=-1)
    stages = []
    yield stages
    stages += _collect_stage_metrics(spark, last_stage_id).values()


def rows_shuffled(stages: list[StageMetrics]) -> int:
    return sum(stage.rows_shuffled for stage in stages)


def bytes_shuffled(stages: list[StageMetrics]) -> int:
    return sum(stage.bytes_shuffled for stage in stages)
