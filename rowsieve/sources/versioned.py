"""Versioned outputs that support overwrites and updates without modifying or deleting files.

Each write goes to a new subdirectory and is committed by creating a marker in ``_published``. Readers therefore see
the previous version until a write completes, even on object stores. Only one job may write to a directory at a time.
Cleanup of superseded versions is left to the owner's retention policy.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rowsieve.errors import InputError
from rowsieve.plans.shaping import create_small_df
from rowsieve.sources.filesystem import Location


class Version(NamedTuple):
    number: int
    kind: str
    path: str


class VersionedFolder:
    """A directory of immutable versions, of which the latest published one is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> list[Version]:
        """Return the published versions, oldest first."""
        names = Location(self.spark, f"{self.root}/_published").names("[0-9]*")
        return [
            Version(int(name.split("-")[0]), name.split("-")[1], f"{self.root}/{name}")
            for name in names
        ]

    def last_number(self) -> int:
        """Return the latest version number, or -1 if nothing has been published."""
        return max((version.number for version in self.versions()), default=-1)

    def latest(self) -> Version:
        versions = self.versions()
        if not versions:
            raise InputError(f"nothing has been published in {self.root}")
        return versions[-1]

    @contextmanager
    def publish(self, version: int | None = None, kind: str = "full") -> Iterator[str]:
        """Yield a new path to write to, and publish it if the block exits without an error."""
        if version is None:
            version = self.last_number() + 1
        name = f"{version:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        yield f"{self.root}/{name}"
        Location(self.spark, f"{self.root}/_published/{name}").write_text("")


class AppendTable:
    """An append-only Parquet table with one numbered part per write.

    Every ``PARTS_PER_MERGE`` parts of a tier are compacted into one part of the next tier, so reads open few parts.
    """

    PARTS_PER_MERGE = 16

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self._schema = spark, schema
        self._folder = VersionedFolder(spark, root)

    def last_version(self) -> int:
        """Return the latest version number, or -1 if nothing has been written."""
        return self._folder.last_number()

    def read(self) -> DataFrame:
        return self._read(
            [path for tier_paths in self._tiers().values() for path in tier_paths]
        )

    def write(self, df: DataFrame, *, version: int) -> None:
        """Append ``df``, skipping the write if ``version`` is already committed."""
        if version <= self.last_version():
            return
        paths_by_tier, tier = self._tiers(), 0
        while len(paths_by_tier.get(tier, ())) >= self.PARTS_PER_MERGE - 1:
            df = df.unionByName(self._read(paths_by_tier[tier]))
            tier = tier + 1
        with self._folder.publish(version, f"part{tier or ''}") as path:
            df.write.parquet(path)

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _tiers(self) -> dict[int, list[str]]:
        """Return the paths of the active parts by tier. A part contains the rows of all earlier lower-tier parts."""
        paths_by_tier = {}
        for version in self._folder.versions():
            tier = int(version.kind.removeprefix("part") or 0)
            paths_by_tier = {
                other_tier: paths
                for other_tier, paths in paths_by_tier.items()
                if other_tier >= tier
            }
            paths_by_tier.setdefault(tier, []).append(version.path)
        return paths_by_tier


class KeyedTable:
    """A merge-on-read Parquet table with upserts and deletes by a non-null key.

    Writes store only the changed rows, and reads merge these deltas into the latest full snapshot. After
    ``MAX_CHANGES`` deltas, the next write compacts the table into a new snapshot to keep reads fast.
    """

    MAX_CHANGES = 16

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        schema: str | None = None,
    ):
        """A table with a declared ``schema`` reads as empty before its first write."""
        self.spark, self.keys = spark, list(keys)
        self._folder = VersionedFolder(spark, root)
        self._declared = self._schema = schema

    def last_version(self) -> int:
        """Return the latest version number, or -1 if nothing has been written."""
        return self._folder.last_number()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state just before version ``before``."""
        versions = self._current_versions(before)
        if not versions and self._declared:
            return create_small_df(self.spark, [], self._declared)
        if not versions:
            raise InputError(f"nothing has been published in {self._folder.root}")
        snapshot_df = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        ).parquet(versions[0].path)
        self._schema = snapshot_df.schema
        if len(versions) == 1:
            return snapshot_df
        reader = self.spark.read.schema(
            snapshot_df.selectExpr("*", "false AS _deleted", "0L AS _version").schema
        )
        changes_df = reader.parquet(*(version.path for version in versions[1:]))
        if len(versions) > 2:
            recency_rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _version DESC)"
            changes_df = changes_df.selectExpr(
                "*", f"{recency_rank_expr} AS _age"
            ).where("_age = 1")
        return self._apply(snapshot_df, changes_df)

    def write(
        self, df: DataFrame, *, deleted: str = "false", version: int | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key, and delete the keys that match the ``deleted`` predicate.

        An already committed ``version`` is skipped, so replaying a micro-batch is idempotent.
        """
        current_versions = self._current_versions(None)
        next_version = current_versions[-1].number + 1 if current_versions else 0
        version = next_version if version is None else version
        if version < next_version:
            return
        changes_df = df.selectExpr(
            "*", f"{deleted} AS _deleted", f"{version}L AS _version"
        )
        if not current_versions:
            kind = "full"
            output_df = df.where(f"NOT ({deleted})")
        elif len(current_versions) > self.MAX_CHANGES:
            kind = "full"
            output_df = self._apply(self.read(), changes_df)
        else:
            kind, output_df = "changes", changes_df
        with self._folder.publish(version, kind) as path:
            output_df.write.parquet(path)
        if kind == "full":
            self._schema = output_df.schema

    def _current_versions(self, before: int | None) -> list[Version]:
        """Return the latest full snapshot and the deltas that follow it."""
        versions = [
            version
            for version in self._folder.versions()
            if before is None or version.number < before
        ]
        snapshot_index = max(
            (index for index, version in enumerate(versions) if version.kind == "full"),
            default=0,
        )
        return versions[snapshot_index:]

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(
            changes_df.select(*self.keys), self.keys, "left_anti"
        ).select(*base_df.columns)
        return unchanged_df.unionByName(
            changes_df.where("NOT _deleted").select(*base_df.columns)
        )
