"""SparkSession builder with tuned defaults. The jobs also work with any other session."""

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs run the same plans for every batch, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session, and per-session class loaders slow down compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Additional defaults for local mode on Linux.
LOCAL_DEFAULTS = {
    # Avoids TCP latency in Python tasks. Cluster temp paths may exceed the socket path limit.
    "spark.python.unix.domain.socket.enabled": "true",
    # Partition discovery would otherwise launch one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Favour throughput over short GC pauses. Use vfork since Hadoop spawns `chmod` per local file.
    "spark.driver.defaultJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=vfork"
    ),
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one set by `spark-submit`."""
    is_local_linux = (
        sys.platform == "linux" and (master or "").partition("[")[0] == "local"
    )
    options = {**DEFAULTS, **(LOCAL_DEFAULTS if is_local_linux else {}), **(conf or {})}
    builder = SparkSession.builder.appName("newsframe").config(map=options)
    return (builder.master(master) if master else builder).getOrCreate()
