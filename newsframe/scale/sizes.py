"""DataFrame size estimation for broadcast and repartitioning decisions."""

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.scale.settings import BROADCAST_BYTES

# Spark's minimum file split size, regardless of how expensive the rows are to process.
_MIN_SPLIT_BYTES = 4 * 2**20

# Target input bytes per task for rows that are expensive to process.
_EXPENSIVE_BYTES_PER_TASK = 2**18


def fits_broadcast(df: DataFrame, row_bytes: Column) -> bool:
    """Run a job to check whether the sum of `row_bytes` is within the broadcast limit."""
    total_bytes = df.agg(F.sum(row_bytes.cast("long"))).first()[0]
    return (total_bytes or 0) <= BROADCAST_BYTES.get(df.sparkSession)


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of `df` from plan statistics, without a job."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(_estimate_plan_bytes(leaves.apply(i)) for i in range(leaves.size()))


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_plan_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input that is expensive to process but too small to use all cores."""
    if df.isStreaming:
        return df
    source_bytes = estimate_source_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(source_bytes // _EXPENSIVE_BYTES_PER_TASK, num_cores)
    return (
        df.repartition(num_tasks)
        if num_tasks > 2 * (1 + source_bytes // _MIN_SPLIT_BYTES)
        else df
    )


def _estimate_plan_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))
