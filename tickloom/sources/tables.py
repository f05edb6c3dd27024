"""Parquet tables whose writes can be retried after a failure without data loss or duplicates.

``AppendTable`` stores immutable rows and ``VersionedTable`` mutable ones. Executors write all
rows, and only declared columns are stored. A versioned table does not support concurrent writers.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import clock
from tickloom.operators.keyed import get_latest_per_key, anti_join
from tickloom.sources import schemas
from tickloom.sources.folders import Folder
from tickloom.sources.schemas import Schema

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMMIT_FOLDER = re.compile(r"commit=(\d+)_(\d+)_([\w-]*)")
_REMOVED = "_removed"
_MANIFESTS = "_manifests"
_MAX_RETAINED_MANIFESTS = 4


@dataclass(frozen=True)
class AppendTable:
    """An append-only table in plain partitioned Parquet: ``event_date=<day>/load_id=<load>``.

    Retrying a load overwrites the partitions of its earlier attempt, so replaying a batch is
    idempotent. An empty load creates no partition or data file.
    """

    folder: Folder
    schema: Schema
    time_column: str = "event_time"

    def append(self, df: DataFrame, load_id: str) -> None:
        """Write ``df`` to the partitions for ``load_id``."""
        partitions = {
            "event_date": clock.utc_date(self.time_column),
            "load_id": F.lit(load_id),
        }
        (
            schemas.conform_to_schema(df, self.schema, f"a load for {self.folder.path}")
            .withColumns(partitions)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.folder.path, mode="overwrite", partitionBy=list(partitions))
        )

    def read(
        self,
        event_dates: Collection[date | None] | None = None,
        loads: Column | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered by ``loads``, a predicate on ``load_id``.

        ``event_dates`` prunes partitions up front, so other dates' directories are never listed.
        """
        folders = [self.folder]
        if event_dates is not None:
            folders = [
                self.folder / f"event_date={day or _NULL_PARTITION}"
                for day in event_dates
            ]
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return schemas.create_small_dataframe(self.folder.spark, self.schema)
        ddl = schemas.to_ddl({**self.schema, "event_date": "date", "load_id": "string"})
        reader = self.folder.spark.read.schema(ddl).option("basePath", self.folder.path)
        df = reader.parquet(*paths)
        return (df if loads is None else df.filter(loads)).select(*self.schema)


class Commit(NamedTuple):
    """A commit directory of a versioned table, covering versions ``first`` through ``last``."""

    last: int
    first: int
    label: str

    @property
    def name(self) -> str:
        """The directory name, which sorts from the oldest commit to the latest."""
        return f"commit={self.last:010d}_{self.first:010d}_{self.label}"


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table that supports full overwrites and upserts by key.

    Each write goes to a new directory and becomes visible once a small manifest lists it. Data
    files are immutable, so an interrupted write leaves the previous version readable, concurrent
    readers are unaffected, and upsert cost depends on the number of changed rows, not table size.

    A write may include a ``label`` that records input progress. It is committed atomically with
    the data, so a restarted job can skip input that has already been processed.
    """

    folder: Folder
    schema: Schema
    keys: Sequence[str] = ()
    fold_after: int = 32

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current rows, filtered by ``predicate`` if given; empty before the first write.

        The predicate is pushed down to the file scan, before versions are merged. If it matches
        a row, it must therefore also match all later versions of that row and its tombstone.
        """
        commits = self._current()
        if not commits:
            return schemas.create_small_dataframe(self.folder.spark, self.schema)
        df = self._scan(commits[:1], predicate).drop("commit")
        if delta_commits := commits[1:]:
            unchanged_df = anti_join(
                df, self._scan(delta_commits, predicate), self.keys
            )
            df = unchanged_df.unionByName(self._newest(delta_commits, predicate))
        return df.filter(F.isnull(_REMOVED)).select(*self.schema)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the entire table with ``df``."""
        self._write(self._conform(df), label, first=0)

    def upsert(
        self, df: DataFrame, label: str = "", remove: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key and delete the rows in ``remove``, in a single commit.

        Keys must be unique across both DataFrames combined.
        """
        if not self.keys:
            raise ValueError(f"{self.folder.path} has no keys to upsert by")
        changes_df = self._conform(df)
        if remove is not None:
            tombstones_df = self._conform(remove).withColumn(_REMOVED, F.lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._fold(self._write(changes_df, label))

    def compact(self) -> None:
        """Rewrite the current rows as a single commit, so reads need no merge."""
        if len(self._current()) > 1:
            self.replace(self.read(), self.last_label())

    def register(self, view_name: str) -> None:
        """Compact the table and register it as a catalog view, for readers without this library."""
        self.compact()
        (commit,) = self._current()
        escaped_uri = (self.folder / commit.name).uri().replace("`", "``")
        query = f"SELECT {', '.join(self.schema)} FROM parquet.`{escaped_uri}`"
        self.folder.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current())

    def last_label(self) -> str:
        """Return the latest commit's label, or an empty string if there is no label or commit."""
        commits = self._current()
        return commits[-1].label if commits else ""

    def obsolete_paths(self) -> list[str]:
        """List directories that new readers no longer need, for the caller's retention cleanup."""
        active = self._current()
        latest_version = active[-1].last if active else -1
        stale = (
            c
            for c in _parse_commits(self.folder.names())
            if c.last < latest_version and c not in active
        )
        return [(self.folder / commit.name).path for commit in stale]

    def _fold(self, commits: list[Commit]) -> None:
        """Compact delta commits in groups of ``fold_after``, over two tiers, to keep reads fast.

        Larger merges are left to ``compact``, so write amplification does not grow with table age.
        """
        for tier_size in (self.fold_after, self.fold_after**2):
            deltas = commits[1:][-self.fold_after :]
            if len(deltas) < self.fold_after or any(
                c.last - c.first + 1 >= tier_size for c in deltas
            ):
                return
            commits = self._write(
                self._newest(deltas), deltas[-1].label, first=deltas[0].first
            )

    def _manifests(self) -> list[str]:
        return [name for name in (self.folder / _MANIFESTS).names() if name.isdigit()]

    def _current(self) -> list[Commit]:
        """Return the active commits listed in the latest manifest, oldest first."""
        if manifests := self._manifests():
            latest_manifest = self.folder / _MANIFESTS / manifests[-1]
            return _parse_commits(latest_manifest.read_bytes().decode().split())
        # Without a manifest, fall back to completed commits that no later commit supersedes.
        active: list[Commit] = []
        for commit in reversed(_parse_commits(self.folder.names())):
            is_superseded = active and commit.last >= active[-1].first
            if not is_superseded and (self.folder / commit.name / "_SUCCESS").exists():
                active.append(commit)
        return active[::-1]

    def _write(
        self, df: DataFrame, label: str, first: int | None = None
    ) -> list[Commit]:
        """Commit ``df``, superseding versions from ``first`` on, and return the active commits."""
        active = self._current()
        for version in itertools.count(active[-1].last + 1 if active else 0):
            commit = Commit(version, version if first is None else first, label)
            if not _COMMIT_FOLDER.fullmatch(commit.name):
                raise ValueError(
                    f"a label holds only letters, digits, '_' and '-': {label!r}"
                )
            # A failed attempt may have left a directory with this name.
            if not (self.folder / commit.name).exists():
                break
        df.write.parquet((self.folder / commit.name).path)

        active = [*(c for c in active if c.last < commit.first), commit]
        manifest_dir = self.folder / _MANIFESTS
        temp_manifest = self.folder / _MANIFESTS / "draft"
        temp_manifest.write_bytes("\n".join(commit.name for commit in active).encode())
        temp_manifest.move_to(manifest_dir / f"{version:010d}")
        # Archive old manifests in the new commit's directory to keep manifest listing cheap.
        for name in self._manifests()[:-_MAX_RETAINED_MANIFESTS]:
            (manifest_dir / name).move_to(
                self.folder / commit.name / f"_manifest_{name}"
            )
        return active

    def _scan(self, commits: Sequence[Commit], predicate: Column | None) -> DataFrame:
        ddl = schemas.to_ddl({**self.schema, _REMOVED: "boolean", "commit": "string"})
        reader = self.folder.spark.read.schema(ddl).option("basePath", self.folder.path)
        df = reader.parquet(*((self.folder / commit.name).path for commit in commits))
        return df if predicate is None else df.filter(predicate)

    def _newest(
        self, commits: Sequence[Commit], predicate: Column | None = None
    ) -> DataFrame:
        df = self._scan(commits, predicate)
        if len(commits) == 1:
            return df.drop("commit")
        versioned_df = df.withColumn(
            "commit", F.expr("bigint(substring_index(commit, '_', 1))")
        )
        return get_latest_per_key(versioned_df, self.keys, "commit").drop("commit")

    def _conform(self, df: DataFrame) -> DataFrame:
        return schemas.conform_to_schema(
            df, self.schema, f"a write to {self.folder.path}"
        )


def _parse_commits(names: Iterable[str]) -> list[Commit]:
    matches = filter(None, map(_COMMIT_FOLDER.fullmatch, names))
    return [Commit(int(match[1]), int(match[2]), match[3]) for match in matches]
