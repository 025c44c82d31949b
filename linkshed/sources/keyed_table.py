"""Upserts on plain Parquet, for clusters without a table format that supports MERGE."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from linkshed.sources.buckets import BUCKET, BucketSpec
from linkshed.toolkit.files import (
    glob_paths,
    list_committed_folders,
    read_folders,
    replace_table,
)
from linkshed.toolkit.joins import join_null_safe

SNAPSHOT, CHANGES = "snapshot", "changes"
VERSION, DELETED = "_version", "_deleted"
CHANGES_PER_SNAPSHOT = 16


class KeyedTable:
    """A versioned, merge-on-read table that supports upserts by key. A key may have multiple rows.

    Each version is a directory containing either a full snapshot or only the changed keys. A version is visible only
    after Spark commits it, so an interrupted write leaves the previous version current. Rewriting a committed version
    is a no-op, so retries are idempotent. Write cost is proportional to the changes, and periodic compaction into a
    snapshot keeps reads fast. Concurrent writers are not supported. Setting ``buckets`` enables bucket pruning for
    key lookups; the bucket spec must not change once the table is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str,
        buckets: BucketSpec | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._buckets = buckets
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return sorted({version for version, _ in self._finished()})

    def read(
        self, version: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (the latest by default), optionally filtered to ``keys``."""
        active_commits = self._in_force(version)
        bucket_glob = (
            self._buckets.holding(keys)
            if self._buckets and keys is not None
            else f"{BUCKET}=*"
        )
        df = self._scan(active_commits, bucket_glob)
        if keys is not None:
            df = join_null_safe(
                df, keys.select(*self._keys).distinct(), self._keys, "left_semi"
            )
        change_commits = [
            commit for commit in active_commits[1:] if commit[1] == CHANGES
        ]
        if change_commits:
            latest = (
                self._scan(change_commits, bucket_glob)
                .groupBy(*self._keys)
                .agg(F.max(VERSION).alias("_newest"))
            )
            df = join_null_safe(df, latest, self._keys, "left").filter(
                f"{VERSION} = coalesce(_newest, {VERSION})"
            )
        return df.filter(f"NOT {DELETED}").select(*self._schema.names)

    def overwrite(self, version: int, df: DataFrame) -> None:
        """Replace the table's contents with a snapshot of ``df``."""
        self._write(version, SNAPSHOT, df.withColumn(DELETED, lit(False)))

    def upsert(
        self, version: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in ``df``, and delete keys that appear only in ``cleared``."""
        changes = df.withColumn(DELETED, lit(False))
        if cleared is not None:
            tombstones = cleared.select(*self._keys).withColumn(DELETED, lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(version, CHANGES, changes)
        if len(self._in_force(version)) > CHANGES_PER_SNAPSHOT:
            self.overwrite(version, self.read(version))

    def _folder(self, version: int, kind: str) -> str:
        return f"{self._path}/{version:010d}.{kind}"

    def _finished(self) -> list[tuple[int, str]]:
        name_parts = (
            name.partition(".")
            for name in list_committed_folders(self._spark, self._path)
        )
        return sorted((int(version), kind) for version, _, kind in name_parts)

    def _in_force(self, version: int | None) -> list[tuple[int, str]]:
        """Return the latest snapshot commit, if any, and the change commits after it, up to ``version``."""
        commits = [
            commit
            for commit in self._finished()
            if version is None or commit[0] <= version
        ]
        return commits[
            max(
                (index for index, (_, kind) in enumerate(commits) if kind == SNAPSHOT),
                default=0,
            ) :
        ]

    def _scan(self, commits: list[tuple[int, str]], buckets: str) -> DataFrame:
        storage_schema = (
            StructType(list(self._schema.toNullable()))
            .add(VERSION, "long")
            .add(DELETED, "boolean")
        )
        folders = [self._folder(*commit) for commit in commits]
        if self._buckets:
            folders = [
                bucket_path
                for folder in folders
                for bucket_path in glob_paths(self._spark, folder, buckets)
            ]
        return read_folders(self._spark, folders, storage_schema)

    def _write(self, version: int, kind: str, df: DataFrame) -> None:
        commits = self._finished()
        if (version, kind) in commits or (version, SNAPSHOT) in commits:
            return
        if commits and version < commits[-1][0]:
            raise ValueError(
                f"Cannot add version {version} to {self._path}, which is already at {commits[-1][0]}"
            )
        versioned_df = df.select(
            *self._schema.names, lit(version).cast("long").alias(VERSION), DELETED
        )
        if self._buckets:
            replace_table(
                self._buckets.arrange(versioned_df), self._folder(version, kind), BUCKET
            )
        else:
            replace_table(versioned_df, self._folder(version, kind))
