"""Collect task metrics for a block of code from Spark's status store."""

from collections import Counter
from contextlib import contextmanager


@contextmanager
def capture_task_metrics(spark):
    """Yield a counter of ``tasks``, ``shuffled_bytes`` and ``result_bytes``, populated on exit."""
    totals = Counter()
    previous_stage_id = next(
        (stage.stageId() for stage in iter_stages_newest_first(spark)), -1
    )
    yield totals
    for stage in iter_stages_newest_first(spark):
        if stage.stageId() <= previous_stage_id:
            break
        totals.update(
            tasks=stage.numCompleteTasks(),
            shuffled_bytes=stage.shuffleWriteBytes(),
            result_bytes=stage.resultSize(),
        )
    assert totals["tasks"]


def iter_stages_newest_first(spark):
    context, jvm = spark._jsc.sc(), spark._jvm
    context.listenerBus().waitUntilEmpty()
    empty_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = (
        context.statusStore()
        .stageList([], False, False, empty_quantiles, [])
        .iterator()
    )
    while stages.hasNext():
        yield stages.next()
