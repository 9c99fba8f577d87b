"""Size thresholds for choosing execution strategies, read from the Spark session config.

They control how work is partitioned and never change the result of an exact operator.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark config option with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum bytes to collect and broadcast. Larger join sides are shuffled.
BROADCAST_BYTES = Setting("spark.newsframe.broadcastBytes", 64 * 2**20)

# Rows per side that a task compares at once. Lower it for high-dimensional embeddings.
TILE_ROWS = Setting("spark.newsframe.tileRows", 32_768)

# Join keys with more rows than this are salted across multiple tasks.
HOT_KEY_ROWS = Setting("spark.newsframe.hotKeyRows", 50_000)

# Maximum input bytes per micro-batch, so that a large backlog is committed incrementally.
BATCH_BYTES = Setting("spark.newsframe.batchBytes", 256 * 2**30)

# Target bucket size when partitioning a store for lookups.
BUCKET_BYTES = Setting("spark.newsframe.bucketBytes", 64 * 2**20)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
