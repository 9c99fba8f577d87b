"""Versioned Parquet tables with atomic writes that are safe to retry after a failure.

Each write goes to its own directory and becomes visible once recorded in the `CommitLog`, so
readers never see partial output from a failed job. A write whose label is already committed is
skipped, which makes replays idempotent. Files are never overwritten or deleted, so a job can read
the table it is writing to. A table supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsframe.functions.text import quoted
from newsframe.scale.filesystem import HadoopPath
from newsframe.scale.joins import null_safe_key_match, split_by_keys
from newsframe.scale.settings import BUCKET_BYTES
from newsframe.schemas import TEXT, record
from newsframe.sources.commits import Commit, CommitLog, get_active_commits
from newsframe.sources.dataset import conform_to_schema, create_empty_df

# Minimum number of writes that makes automatic compaction worthwhile.
FEWEST_TO_COMPACT = 8


@dataclasses.dataclass(frozen=True)
class Table:
    """A table at `location`. `merge` matches rows by `key`; files are sorted by `sort_by`.

    Compaction hash-partitions rows on the `lookup` column so that `read_for` can prune buckets. A
    missing table reads as empty. Plain Parquet files at `location` are read-only; to modify them,
    `adopt` them into a table at a new location.
    """

    spark: SparkSession
    location: str
    schema: StructType
    key: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    lookup: str | None = None
    version: int | None = None

    def commits(self) -> list[Commit]:
        """Return the table's commits, oldest first."""
        return CommitLog(self.spark, self.location).read()[: self.version]

    def snapshot(self) -> Table:
        """Pin the table to its current version for repeatable reads during concurrent writes."""
        return dataclasses.replace(self, version=len(self.commits()))

    def read(self) -> DataFrame:
        """Read the current rows. Later writes do not affect the result."""
        return self.read_with_actions().drop("action")

    def read_with_actions(self) -> DataFrame:
        """Read rows with their `action` from the latest write if it was a merge, else `kept`."""
        return self._rows(get_active_commits(self.commits()))

    def read_for(self, batch_df: DataFrame) -> DataFrame:
        """Read the buckets for the batch's `lookup` values. May also return non-matching rows."""
        return self._rows(get_active_commits(self.commits()), batch_df).drop("action")

    def appended_since(self, version: int) -> DataFrame | None:
        """Return the rows appended after `version`.

        Returns None if any later write, other than a compaction, is not an append or was removed.
        """
        later_commits = [
            commit for commit in self.commits()[version:] if commit.kind != "compact"
        ]
        folders = set(HadoopPath(self.spark, f"{self.location}/data").names())
        if any(
            commit.kind != "append" or commit.folder not in folders
            for commit in later_commits
        ):
            return None
        return self._scan(
            [self._folder(commit) for commit in later_commits], self.schema
        )

    def highest(self, column: str) -> int:
        """Return the maximum of an integer column, or 0. Each write's maximum is cached on disk."""
        max_values = [0]
        for commit in get_active_commits(self.commits()):
            stats_path = HadoopPath(
                self.spark, f"{self._folder(commit)}/_highest_{column}"
            )
            if not stats_path.exists():
                df = self._scan(self._paths(commit), self.schema)
                stats_path.create(str(df.agg(F.max(column)).first()[0] or 0))
            max_values.append(int(stats_path.read_text()))
        return max(max_values)

    def adopt(self, path: str) -> Table:
        """Initialize an empty table from existing Parquet files without copying or changing them."""
        if not self.commits():
            commit = self._next_commit("adopt")
            source_path = str(HadoopPath(self.spark, path))
            HadoopPath(self.spark, f"{self._folder(commit)}/_source").create(
                source_path
            )
            self._finish(commit)
        return self

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append the rows and return them as stored."""
        return self._write_once(df, "append", label, self.schema)

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Replace the table's contents with the rows and return them as stored."""
        return self._write_once(df, "replace", label, self.schema)

    def merge(self, changes_df: DataFrame, label: str = "") -> DataFrame:
        """Apply row-level changes and return them as stored. Unchanged rows are not rewritten.

        Each change has an `action`: `inserted` adds the row, `updated` upserts it by key, and
        `deleted` removes all rows with its key. A change must have the same `lookup` value as the
        rows it updates or deletes.
        """
        return self._write_once(changes_df, "merge", label, self._changes)

    def compact(self, since: int = 0) -> None:
        """Compact all writes from version `since` onward into a single write."""
        active_commits = get_active_commits(self.commits())
        if not (
            to_compact := [
                commit for commit in active_commits if commit.version >= since
            ]
        ):
            return
        df = self._rows(to_compact)
        if needs_tombstones := to_compact != active_commits and any(
            commit.hides_rows for commit in to_compact
        ):
            # Write tombstones so superseded rows in older writes stay hidden, including in lookups.
            key_columns = [
                name for name in self.schema.names if name in (*self.key, self.lookup)
            ]
            tombstones_df = self._edits(to_compact).select(
                *key_columns, F.lit("deleted").alias("action")
            )
            df = df.unionByName(tombstones_df.distinct(), allowMissingColumns=True)

        total_bytes = sum(map(self._size, to_compact))
        sort_columns = [*self.sort_by, *self.key]
        num_buckets = (
            max(math.ceil(total_bytes / BUCKET_BYTES.get(self.spark)), 1)
            if self.lookup
            else 0
        )
        if num_buckets:
            df = df.withColumn("bucket", self._bucket(num_buckets)).hint(
                "rebalance", "bucket"
            )
            writer = df.sortWithinPartitions("bucket", *sort_columns).write.partitionBy(
                "bucket"
            )
        else:
            writer = (
                df.orderBy(sort_columns) if sort_columns else df.hint("rebalance")
            ).write
        commit = self._next_commit(
            "compact", to_compact[0].version, num_buckets, needs_tombstones
        )
        writer.parquet(self._folder(commit))
        self._finish(commit)

    def prepare_lookups(self) -> Table:
        """Bucket large writes, including adopted files, that `read_for` would have to scan in full.

        This is worthwhile for jobs that look up many small batches, such as streaming jobs.
        """
        unbucketed = [
            commit
            for commit in get_active_commits(self.commits())
            if not commit.buckets
        ]
        if large_versions := [
            c.version
            for c in unbucketed
            if self._size(c) > BUCKET_BYTES.get(self.spark)
        ]:
            self.compact(since=large_versions[0])
        return self

    def superseded(self) -> list[str]:
        """List the directories of superseded and failed writes for a retention policy to remove."""
        active_folders = {
            commit.folder for commit in get_active_commits(self.commits())
        }
        folders = HadoopPath(self.spark, f"{self.location}/data").names()
        unused = [
            name
            for name in folders
            if name < max(active_folders, default="") and name not in active_folders
        ]
        return [f"{self.location}/data/{name}" for name in unused]

    @property
    def _changes(self) -> StructType:
        return StructType([*self.schema, *record(action=TEXT)])

    def _write_once(
        self, df: DataFrame, kind: str, label: str, schema: StructType
    ) -> DataFrame:
        commit = next(
            (
                existing
                for existing in self.commits()
                if label and existing.label == label
            ),
            None,
        )
        if commit is None:
            if missing := set(schema.names) - set(df.columns):
                raise ValueError(
                    f"rows for {self.location} lack the columns {sorted(missing)}"
                )
            if kind != "replace":
                self._compact_if_due()
            commit = self._next_commit(kind, hides_rows=kind == "merge", label=label)
            df = conform_to_schema(df, schema)
            if self.sort_by:
                df = df.sortWithinPartitions(*self.sort_by)
            df.write.parquet(self._folder(commit))
            self._finish(commit)
        return self._scan([self._folder(commit)], schema)

    def _compact_if_due(self) -> None:
        """Compact a write with all later writes once their combined size reaches its own.

        This size-tiered policy limits write amplification.
        """
        active_commits = get_active_commits(self.commits())
        sizes = (
            list(map(self._size, active_commits))
            if len(active_commits) >= FEWEST_TO_COMPACT
            else []
        )
        for i in range(len(sizes) - FEWEST_TO_COMPACT + 1):
            if sizes[i] <= sum(sizes[i + 1 :]):
                self.compact(since=active_commits[i].version)
                return

    def _next_commit(self, *args, **kwargs) -> Commit:
        commits = self.commits()
        if not commits and self._plain_files():
            raise ValueError(
                f"{self.location} holds plain files; adopt them at a new location"
            )
        return Commit(Commit.name_for(len(commits) + 1), *args, **kwargs)

    def _finish(self, commit: Commit) -> None:
        CommitLog(self.spark, self.location).add(commit)

    def _rows(
        self, commits: list[Commit], batch_df: DataFrame | None = None
    ) -> DataFrame:
        """Resolve the commits into current rows, pruning to the buckets for `batch_df` if given."""
        if not commits:
            return self._scan(self._plain_files(), self.schema).withColumn(
                "action", F.lit("kept")
            )
        df = self._written(commits, batch_df)
        if edit_commits := [commit for commit in commits if commit.hides_rows]:
            latest_version = F.max("write").alias("edited_in")
            edits_df = self._edits(edit_commits, batch_df)
            latest_edits_df = (
                edits_df.groupBy(*self.key).agg(latest_version).alias("edit")
            )
            is_superseded = null_safe_key_match(self.key, "row", "edit") & (
                F.col("write") < F.col("edited_in")
            )
            df = df.filter(~F.col("action").eqNullSafe("deleted"))
            affected_df, unaffected_df = split_by_keys(df, edits_df.select(*self.key))
            df = (
                affected_df.alias("row")
                .join(latest_edits_df, is_superseded, "left_anti")
                .union(unaffected_df)
            )
        merge_version = commits[-1].version if commits[-1].kind == "merge" else 0
        action = F.when(F.col("write") == merge_version, F.col("action")).otherwise(
            "kept"
        )
        return df.withColumn("action", action).drop("write")

    def _edits(
        self, commits: list[Commit], batch_df: DataFrame | None = None
    ) -> DataFrame:
        return self._written(commits, batch_df).filter(
            F.col("action").isin("updated", "deleted")
        )

    def _written(self, commits: list[Commit], batch_df: DataFrame | None) -> DataFrame:
        """Union all written rows, with their `action` (if any) and commit version as `write`."""

        def read_commit(commit: Commit) -> DataFrame:
            schema = self._changes if commit.hides_rows else self.schema
            df = conform_to_schema(
                self._scan(self._paths(commit, batch_df), schema), self._changes
            )
            return df.withColumn("write", F.lit(commit.version))

        return reduce(DataFrame.union, map(read_commit, commits))

    def _paths(self, commit: Commit, batch_df: DataFrame | None = None) -> list[str]:
        folder = self._folder(commit)
        if commit.kind == "adopt":
            return [HadoopPath(self.spark, f"{folder}/_source").read_text()]
        if batch_df is None or commit.buckets <= 1:
            return [folder]
        bucket_rows = batch_df.select(self._bucket(commit.buckets)).distinct().collect()
        partition_names = {f"bucket={bucket}" for (bucket,) in bucket_rows}
        return [
            f"{folder}/{n}"
            for n in HadoopPath(self.spark, folder).names()
            if n in partition_names
        ]

    def _bucket(self, num_buckets: int) -> Column:
        lookup_value = F.col(self.lookup).cast(self.schema[self.lookup].dataType)
        return F.pmod(F.xxhash64(lookup_value), num_buckets)

    def _plain_files(self) -> list[str]:
        names = set(HadoopPath(self.spark, self.location).names()) - {
            "data",
            *CommitLog.FOLDERS,
        }
        return (
            [self.location]
            if any(not name.startswith(("_", ".")) for name in names)
            else []
        )

    def _folder(self, commit: Commit) -> str:
        return f"{self.location}/data/{commit.folder}"

    def _size(self, commit: Commit) -> int:
        return sum(HadoopPath(self.spark, path).size() for path in self._paths(commit))

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .selectExpr(*map(quoted, schema.names))
        )
