"""Helpers for inspecting executed Spark plans and stage metrics."""

import contextlib
import itertools
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@contextlib.contextmanager
def recorded_steps(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list, filled on exit with the operator descriptions of every query run in the block.

    Includes queries that write intermediate tables. Reused operators are counted once.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()

    def query_ids_newest_first() -> Iterator[int]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next().executionId()

    operators: list[str] = []
    baseline_id = next(query_ids_newest_first(), -1)
    yield operators
    for query_id in itertools.takewhile(
        lambda x: x > baseline_id, query_ids_newest_first()
    ):
        nodes = status_store.planGraph(query_id).allNodes().iterator()
        while nodes.hasNext():
            operators.append(nodes.next().desc())


@contextlib.contextmanager
def recorded_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter, filled on exit with metrics summed over all stages run in the block.

    `read` and `shuffled` are row counts, and `shuffled_bytes` is the shuffle write size.
    """
    sc = spark._jsc.sc()

    def stages_newest_first() -> Iterator:
        sc.listenerBus().waitUntilEmpty()
        any_status = spark._jvm.java.util.ArrayList()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = sc.statusStore().stageList(
            None, False, False, no_quantiles, any_status
        )
        stage_iter = stages.iterator()
        while stage_iter.hasNext():
            yield stage_iter.next()

    metrics = Counter()
    baseline_id = next((stage.stageId() for stage in stages_newest_first()), -1)
    yield metrics
    for stage in itertools.takewhile(
        lambda x: x.stageId() > baseline_id, stages_newest_first()
    ):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
        metrics.update(shuffled_bytes=stage.shuffleWriteBytes())


@contextlib.contextmanager
def only_scalable_steps(spark: SparkSession) -> Iterator[None]:
    """Fail if any query run in the block uses a cross join, nested loop join or Python UDF."""
    with recorded_steps(spark) as operators:
        yield
    assert operators
    assert not [
        op for op in operators if any(name in op for name in UNSCALABLE_OPERATORS)
    ]


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )
