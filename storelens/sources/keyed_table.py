"""Upserts on plain Parquet, which has no MERGE."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank, xxhash64
from pyspark.sql.types import StructType

from storelens import folders
from storelens.folders import Version, new_version, iter_committed_versions
from storelens.operators.frames import materialize, create_local_df, union_all
from storelens.operators.joins import (
    collect_distinct_values,
    null_safe_semi_join,
    isin_literals,
    null_safe_anti_join,
)

# Spark ignores underscore-prefixed files and subdirectories when it scans a batch.
_FILTERED = "_FILTERED"
_OLDEST_KEPT = "_OLDEST_KEPT"
_ATTACHED = "_attached"
_KEY_HASH_COLUMN = "_key_hash"
# A lookup probes each row group's Bloom filter with up to this many keys, so the false positive rate must be very low.
_LOOKED_UP_KEYS, _FALSE_ALARMS = 100_000, 1e-6


class ExpiredVersionError(LookupError):
    """Raised when the requested table version is no longer retained."""


class ExpirationResult(NamedTuple):
    """Summary of a version expiration. ``left_over`` lists obsolete directories skipped as another run wrote them."""

    kept: range
    expired: range
    kept_bytes: int
    removed_bytes: int
    left_over: list[str]

    def after_removing(
        self, spark: SparkSession, folder: str, is_needed: Callable[[Version], bool]
    ) -> ExpirationResult:
        """Delete the obsolete versions that this run wrote in ``folder`` and return the updated result."""
        version_sizes = {
            version: folders.size(spark, version.path)
            for version in folders.list_versions(spark, folder)
        }
        obsolete = [version for version in version_sizes if not is_needed(version)]
        removed = [
            version for version in obsolete if folders.remove_own(spark, version)
        ]
        return self._replace(
            kept_bytes=self.kept_bytes
            + sum(
                size
                for version, size in version_sizes.items()
                if version not in obsolete
            ),
            removed_bytes=self.removed_bytes
            + sum(version_sizes[version] for version in removed),
            left_over=self.left_over
            + [version.path for version in obsolete if version not in removed],
        )


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table in which each numbered batch replaces all rows for its keys and creates a new version.

    An upsert is atomic and writes only its own rows, regardless of table size. To limit read amplification,
    every ``fold_every`` batches are compacted into one directory, every ``fold_every`` of those are compacted
    again, and so on, so each row is rewritten only O(log n) times. Concurrent writers are not supported.

    A batch with more than ``large_bytes`` of input is sorted by ``order_by``, then by key, and gets a Parquet
    Bloom filter on the keys in each row group of ``group_rows`` rows. A lookup then reads only the row groups
    that contain its keys, even if those keys are not clustered.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    order_by: Sequence[str] = ()
    fold_every: int = 8
    large_bytes: int = 128 * 2**20
    group_rows: int = 4096

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        return next(
            (
                version.number
                for version in iter_committed_versions(self.spark, self.folder)
            ),
            -1,
        )

    def versions(self) -> range:
        """Return the range of readable versions."""
        marked_versions = iter_committed_versions(
            self.spark, self.folder, lambda version: self._has(version, _OLDEST_KEPT)
        )
        return range(
            next((version.number for version in marked_versions), 0),
            self.last_batch() + 1,
        )

    def require(self, version: int) -> int:
        """Return ``version``, raising an error if it has expired or does not exist yet."""
        if version not in (retained := self.versions()):
            error_cls, reason = (
                (ExpiredVersionError, "expired")
                if version < retained.start
                else (LookupError, "is to come")
            )
            raise error_cls(
                f"Version {version} of {self.folder} {reason}; it has versions {retained.start} to {retained.stop - 1}"
            )
        return version

    def read(
        self, keys: DataFrame | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (the latest by default), optionally filtered to ``keys``."""
        snapshot_df = self._resolve(
            self._layers(None if version is None else self.require(version)), keys
        )
        return (
            snapshot_df
            if keys is None
            else null_safe_semi_join(snapshot_df, keys, self.key)
        )

    def read_appended(self, keys: DataFrame) -> DataFrame:
        """Scan the rows that may match ``keys``, without deduplication. Assumes no key is ever written twice."""
        return union_all(self._scans(self._layers(), keys))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._resolve([self._written_as(batch_id)])

    def read_attached(self, batch_id: int, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self._written_as(batch_id).path}/{_ATTACHED}/{name}"
        )

    def upsert(self, rows: DataFrame, batch_id: int, **attached: DataFrame) -> None:
        """Commit ``rows`` and any ``attached`` tables as the next batch. Replaying the latest batch is a no-op."""
        last_batch_id = self.last_batch()
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise ValueError(
                f"{self.folder} is at batch {last_batch_id}; batch {batch_id} belongs to another history"
            )
        self._write(rows, batch_id, 1, **attached)
        span = 1
        while batch_id and batch_id % (span * self.fold_every) == 0:
            span *= self.fold_every
        if span > 1:
            self._fold(
                [
                    layer
                    for layer in self._layers()
                    if layer.number - layer.span >= batch_id - span
                ]
            )

    def expire(self, keep: int) -> ExpirationResult:
        """Expire all but the latest ``keep`` versions and delete the obsolete directories that this run wrote.

        A full compaction runs once the delta layers have half as many rows as the base layer, so storage scales with
        the number of keys. A directory is retained as long as a reader of any retained version may have opened it.
        """
        if keep < 1:
            raise ValueError("The latest version has to be kept")
        versions, layers = self.versions(), self._layers()
        if (
            len(layers) > 1
            and 2 * union_all(self._scans(layers[1:])).count()
            >= self._resolve(layers[:1]).count()
        ):
            self._fold(layers)
        retained = versions[-keep:]
        expired = versions[:-keep]
        if expired:
            folders.touch(
                self.spark, f"{self._written_as(retained.start).path}/{_OLDEST_KEPT}"
            )
        base_layers = self._layers(retained.start - 1)
        result = ExpirationResult(retained, expired, 0, 0, [])
        return result.after_removing(
            self.spark,
            self.folder,
            lambda layer: layer.number >= retained.start or layer in base_layers,
        )

    def _fold(self, layers: Sequence[Version]) -> None:
        if len(layers) > 1:
            self._write(
                self._resolve(layers),
                layers[-1].number,
                sum(layer.span for layer in layers),
            )

    def _write(
        self, rows: DataFrame, batch_id: int, span: int, **attached: DataFrame
    ) -> None:
        rows = rows.to(StructType.fromDDL(self.schema))
        with new_version(self.spark, self.folder, batch_id, span) as path:
            if _estimate_input_bytes(rows) <= self.large_bytes:
                rows.write.parquet(path)
            else:
                parquet_options = {
                    "parquet.block.row.count.limit": self.group_rows,
                    f"parquet.bloom.filter.expected.ndv#{_KEY_HASH_COLUMN}": self.group_rows,
                    f"parquet.bloom.filter.fpp#{_KEY_HASH_COLUMN}": _FALSE_ALARMS,
                }
                sorted_df = materialize(rows).orderBy(*self.order_by, *self.key)
                sorted_df.withColumn(
                    _KEY_HASH_COLUMN, xxhash64(*self.key)
                ).write.options(**parquet_options).parquet(path)
                folders.touch(self.spark, f"{path}/{_FILTERED}")
            for name, attached_df in attached.items():
                attached_df.write.parquet(f"{path}/{_ATTACHED}/{name}")

    def _has(self, layer: Version, mark: str) -> bool:
        return folders.exists(self.spark, f"{layer.path}/{mark}")

    def _written_as(self, batch_id: int) -> Version:
        return next(
            iter_committed_versions(
                self.spark, self.folder, lambda version: version[:2] == (batch_id, 1)
            )
        )

    def _layers(self, last: int | None = None) -> list[Version]:
        """Return the fewest layers that cover each batch up to ``last`` exactly once, oldest first."""
        layers: list[Version] = []

        def is_preceding_layer(version: Version) -> bool:
            return (
                version.number == layers[0].number - layers[0].span
                if layers
                else last in (None, version.number)
            )

        for version in iter_committed_versions(
            self.spark, self.folder, is_preceding_layer
        ):
            layers.insert(0, version)
        return layers

    def _resolve(
        self, layers: Sequence[Version], keys: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's rows from its latest layer. Avoids sorting the base layer, which is usually the largest.

        If ``keys`` is given, the result is only guaranteed to be correct for those keys.
        """
        base_df, *delta_dfs = self._scans(layers, keys)
        if not delta_dfs:
            return base_df
        updates_df = union_all(
            df.withColumn("_place", lit(index)) for index, df in enumerate(delta_dfs)
        )
        recency_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("_place"))
        )
        latest_df = (
            updates_df
            if len(delta_dfs) == 1
            else updates_df.withColumn("_age", recency_rank).filter("_age = 1")
        )
        return null_safe_anti_join(base_df, updates_df, self.key).unionByName(
            latest_df.drop("_age", "_place")
        )

    def _scans(
        self, layers: Sequence[Version], keys: DataFrame | None = None
    ) -> list[DataFrame]:
        bloom_layers = (
            []
            if keys is None
            else [layer for layer in layers if self._has(layer, _FILTERED)]
        )
        key_predicate = self._may_be_among(keys) if bloom_layers else None

        def scan_layer(layer: Version) -> DataFrame:
            if layer not in bloom_layers:
                return self.spark.read.schema(self.schema).parquet(layer.path)
            hashed_df = self.spark.read.schema(
                f"{self.schema}, {_KEY_HASH_COLUMN} bigint"
            ).parquet(layer.path)
            return hashed_df.filter(key_predicate).drop(_KEY_HASH_COLUMN)

        return [scan_layer(layer) for layer in layers] or [
            create_local_df(self.spark, [], self.schema)
        ]

    def _may_be_among(self, keys: DataFrame) -> Column:
        """Build a pushdown predicate: an IN list of key hashes, or a key range if there are too many to list."""
        schema = StructType.fromDDL(self.schema)
        leading_key = col(self.key[0])
        typed_keys = [col(name).cast(schema[name].dataType) for name in self.key]
        if (
            hashes := collect_distinct_values(
                keys, xxhash64(*typed_keys), _LOOKED_UP_KEYS
            )
        ) is not None:
            return isin_literals(_KEY_HASH_COLUMN, hashes)
        return (
            leading_key.between(
                *keys.agg(F.min(leading_key), F.max(leading_key)).first()
            )
            | leading_key.isNull()
        )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of a DataFrame in bytes.

    Checkpoints are measured on disk, because Spark keeps the original plan's estimate, which joins inflate.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        if (
            leaf.nodeName() == "LogicalRDD"
            and leaf.rdd().getCheckpointFile().isDefined()
        ):
            total_bytes += folders.size(
                df.sparkSession, leaf.rdd().getCheckpointFile().get()
            )
        else:
            total_bytes += int(str(leaf.stats().sizeInBytes()))
    return total_bytes
