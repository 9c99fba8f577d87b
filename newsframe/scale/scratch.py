"""Fault-tolerant checkpointing and caching of intermediate results."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from newsframe.scale.filesystem import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under `spark.checkpoint.dir`.

    It lasts until the end of the enclosing `scratch_scope`, or else of the application.
    """
    temp_dir = TemporaryFolder(spark, _get_checkpoint_root(spark))
    if scope := _current_scope.get():
        scope.callback(temp_dir.remove)
    return str(temp_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, to bound a long-running job's storage."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in shared scratch storage and read it back.

    This truncates lineage, freezes partition-dependent values, enables column pruning downstream
    and gives the optimizer accurate size statistics.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` while the block runs. Spark recomputes partitions lost to executor failure."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsframe-"))
    return sc.getCheckpointDir()
