"""Versioned Parquet tables. Each write commits a new version, so readers never see partial updates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextshelf.functions.draws import bucket
from nextshelf.operators.skew import lookup
from nextshelf.sources.storage import Location
from nextshelf.sources.tables import create_small_df

# A bucket that spans this many versions is compacted on its next update.
COMPACT_AFTER = 16
# Maps each bucket of a keyed table to the versions that contain its data.
BUCKET_INDEX_FILE = "_buckets.json"


class VersionedTable:
    """A table stored as a directory of numbered full snapshots.

    Writing an existing version is a no-op, which makes micro-batch retries idempotent. Versions
    are never deleted automatically; ``expired`` lists the paths that are safe to remove.
    """

    kind = "full"

    def __init__(self, folder: Location, schema: str) -> None:
        self.folder = folder
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def latest_version(self, max_version: int | None = None) -> int | None:
        """Return the latest committed version up to ``max_version``, or None if there is none."""
        return max(
            (v for v in self._versions() if max_version is None or v <= max_version),
            default=None,
        )

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as a full snapshot at ``version`` (default: next) and read it back."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        if not self._location(version).exists():
            self._write(df.select(self.columns), version)
        return self.read(version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest). It is empty before the first commit."""
        if (version := self.latest_version(version)) is None:
            return create_small_df(self.folder.spark, [], self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(
            self._location(version).path
        )

    def expired(self, retain_last: int = 2) -> list[str]:
        """List the paths not referenced by the last ``retain_last`` versions.

        A running stream requires the last two versions.
        """
        versions = self._versions()
        referenced = {
            dependency
            for version in versions[-retain_last:]
            for dependency in self._needs(version)
        }
        return [
            self._location(version).path
            for version in versions
            if version not in referenced
        ]

    def _versions(self) -> list[int]:
        return [int(name.removesuffix(f"-{self.kind}")) for name in self.folder.names()]

    def _location(self, version: int) -> Location:
        return self.folder / f"{version:010d}-{self.kind}"

    def _needs(self, version: int) -> set[int]:
        return {version}

    def _write(self, df: DataFrame, version: int) -> None:
        self._location(version).write(df)


class KeyedTable(VersionedTable):
    """A merge-on-read table whose versions store only changed rows, bucketed by the first key.

    A batch reads, writes and compacts only the affected buckets. The bucket count is fixed by
    the first version.
    """

    kind = "changes"

    def __init__(
        self, folder: Location, schema: str, keys: Sequence[str], num_buckets: int = 1
    ) -> None:
        super().__init__(folder, schema)
        self.keys = list(keys)
        self._new_index: list[list[int]] = [[] for _ in range(num_buckets)]

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Insert or update rows by key, deleting keys whose ``is_deleted`` column is true.

        ``changes`` must contain at most one row per key.
        """
        if self._location(version).exists():
            return
        index = self._index(version - 1)
        is_deleted = (
            F.col("is_deleted") if "is_deleted" in changes.columns else F.lit(False)
        )
        df = changes.select(*self.columns, is_deleted.alias("is_deleted"))
        to_compact = {
            bucket_id
            for bucket_id, versions in enumerate(index)
            if len(versions) >= COMPACT_AFTER
        }
        if to_compact := to_compact and to_compact & self._buckets_of(df, len(index)):
            unchanged = self._merged(index, to_compact).join(df, self.keys, "left_anti")
            df = df.unionByName(unchanged, allowMissingColumns=True)
        self._write(
            df,
            version,
            [[] if i in to_compact else versions for i, versions in enumerate(index)],
        )

    def read(
        self,
        version: int | None = None,
        matching: DataFrame | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table as of ``version``, optionally filtered to the keys in ``matching``.

        ``matching`` must have either all key columns or only the first. ``among`` is a small
        DataFrame with one key column, which is broadcast to filter rows before any shuffle.
        """
        index = self._index(version)
        if matching is None or not any(index):
            return self._merged(index, range(len(index)), among=among)
        return self._merged(
            index, self._buckets_of(matching, len(index)), matching, among
        )

    def _merged(
        self,
        index: list[list[int]],
        bucket_ids: Iterable[int],
        matching: DataFrame | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        spark = self.folder.spark
        partitions = [
            (version, bucket_id)
            for bucket_id in bucket_ids
            for version in index[bucket_id]
        ]
        if not partitions:
            return create_small_df(spark, [], self.schema)
        paths = [
            (self._location(version) / f"bucket={bucket_id}").path
            for version, bucket_id in partitions
        ]
        schema = f"{self.schema}, is_deleted boolean, _version int"
        df = spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        if among is not None:
            df = df.join(F.broadcast(among), among.columns, "left_semi")
        if matching is not None and len(matching.columns) == len(self.keys):
            df = df.join(matching, self.keys, "left_semi")
        elif matching is not None:
            df = lookup(df, matching.distinct(), self.keys[0], "left_semi")
        if len({version for version, _ in partitions}) > 1:
            value_cols = [name for name in self.columns if name not in self.keys]
            latest_values = [
                F.max_by(name, "_version").alias(name)
                for name in (*value_cols, "is_deleted")
            ]
            df = df.groupBy(self.keys).agg(*latest_values)
        return df.filter("is_deleted IS NOT TRUE").select(self.columns)

    def _buckets_of(self, df: DataFrame, num_buckets: int) -> set[int]:
        return {
            row[0] for row in df.select(self._bucket(num_buckets)).distinct().collect()
        }

    def _bucket(self, num_buckets: int) -> Column:
        return bucket(num_buckets, F.col(self.keys[0]).cast("bigint"))

    def _index(self, version: int | None) -> list[list[int]]:
        version = self.latest_version(version)
        return (
            self._new_index
            if version is None
            else (self._location(version) / BUCKET_INDEX_FILE).read_json()
        )

    def _needs(self, version: int) -> set[int]:
        return {version}.union(*self._index(version))

    def _write(
        self, df: DataFrame, version: int, base_index: list[list[int]] | None = None
    ) -> None:
        index = [list(versions) for versions in base_index or self._new_index]
        df = df.withColumns(
            {"_version": F.lit(version), "bucket": self._bucket(len(index))}
        )
        with self._location(version).publishing() as staging:
            df.hint("rebalance", "bucket").write.parquet(
                staging.path, partitionBy="bucket"
            )
            for name in staging.names():
                index[int(name.removeprefix("bucket="))].append(version)
            (staging / BUCKET_INDEX_FILE).write_json(index)
