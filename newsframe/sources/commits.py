"""Commit log that tracks the completed writes to a table."""

from __future__ import annotations

import uuid
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from newsframe.scale.filesystem import HadoopPath


class Commit(NamedTuple):
    """A completed write whose `kind` is `adopt`, `replace`, `append`, `merge` or `compact`.

    A compaction supersedes all writes from version `since` onward and may be partitioned into
    `buckets`. `hides_rows` marks a write that updates or deletes rows from earlier writes.
    """

    write: str
    kind: str
    since: int = 0
    buckets: int = 0
    hides_rows: bool = False
    label: str = ""

    @staticmethod
    def name_for(version: int) -> str:
        """Generate a unique write name that won't collide with failed attempts at this version."""
        return f"{version:08d}-{uuid.uuid4().hex[:8]}"

    @classmethod
    def from_marker(cls, marker: str) -> Commit:
        write, details, *label = marker.split(".", 2)
        kind, *numeric_fields = details.split("-")
        since, buckets, hides_rows = map(int, numeric_fields or (0, 0, kind == "merge"))
        return cls(
            write, kind, since, buckets, bool(hides_rows), unquote("".join(label))
        )

    @property
    def marker(self) -> str:
        details = f"{self.kind}-{self.since}-{self.buckets}-{self.hides_rows:d}"
        return ".".join(filter(None, [self.write, details, quote(self.label, safe="")]))

    @property
    def version(self) -> int:
        return int(self.write.partition("-")[0])

    @property
    def folder(self) -> str:
        return f"write={self.write}"


class CommitLog:
    """A log stored as one empty marker file per commit.

    The file name encodes all commit metadata, so a single directory listing reads the whole log.
    """

    FOLDERS = ("commits", "claims")

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def read(self) -> list[Commit]:
        return list(map(Commit.from_marker, self._path("commits").names()))

    def add(self, commit: Commit) -> None:
        """Record a commit, using a fixed claim file per version so only one writer can succeed."""
        claim_path = self._path(f"claims/{commit.version:08d}")
        claim_path.create(commit.marker)
        # Complete the claim holder's commit, in case that writer crashed right after claiming.
        claimed_marker = claim_path.read_text()
        self._path(f"commits/{claimed_marker}").create()
        if claimed_marker != commit.marker:
            raise RuntimeError(
                f"another job wrote to {self._location} meanwhile; run again"
            )

    def _path(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._location}/{name}")


def get_active_commits(commits: list[Commit]) -> list[Commit]:
    """Return the commits that have not been superseded by a later commit."""
    active_commits = []
    for commit in commits:
        if commit.kind not in ("append", "merge"):
            active_commits = [
                earlier for earlier in active_commits if earlier.version < commit.since
            ]
        active_commits.append(commit)
    return active_commits
