"""Partition a corpus into size-bounded shards that can look up corpus-wide counts for their keys.

Joining every word or n-gram of a corpus to its count would shuffle one row per occurrence and send all rows of a hot
key to one task. Instead, each shard pre-aggregates its keys and packs them into one report per key partition
(``part``). Each partition sums its reports and replies with values only, in request order. A key is thus shuffled at
most once per shard, in a few bytes, and the text is shuffled once however many passes read it.

A key present in every shard would still reach its partition once per shard. With very many shards, intermediate
aggregators (``relay``) therefore combine the reports of a bounded number of shards and route the replies back.

All results depend only on the input rows, so a retried task produces the same reports and receives the same replies.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storelens.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    run_offsets,
    sum_by_key,
)
from storelens.llm.columns import null_to_empty
from storelens.operators.frames import union_all
from storelens.session import compute_task_count

SHARD_BYTES = 4 << 20
_MIN_SHARD_BYTES = 1 << 17
# Per-row overhead on top of the text, so that a shard of empty texts is also bounded in size.
_ROW_BYTES = 64
# Maximum number of shards whose reports one task receives.
FAN_IN = 1 << 14
_REPORTS_SCHEMA = "shard int, part int, keys binary, counts binary"
_REPLIES_SCHEMA = "shard int, part int, values binary"


@dataclass(frozen=True)
class Shard:
    """The input of a task: one shard's documents sorted by id, and the replies to its key reports."""

    number: int
    rows: pa.RecordBatch
    parts: int
    replies: pa.Table | None

    def reply(
        self, topic: str, keys: np.ndarray, dtype: np.typing.DTypeLike
    ) -> np.ndarray:
        """Return the value of each key. ``keys`` must match the reported keys, in the same order."""
        messages = self.replies.filter(pc.field("topic") == topic).sort_by("part")
        received = np.frombuffer(
            to_byte_buffer(messages["values"].combine_chunks())[0], dtype
        )
        values = np.empty_like(received)
        values[_partition_keys(keys, self.parts)[0]] = received
        return values


class ShardedCorpus:
    """Documents (``doc_id``, ``text`` and any extra ``columns``) hash-partitioned by id.

    Null text is treated as empty and rows with a null id are dropped. Rows are deduplicated by id, keeping the first
    in byte order.
    """

    def __init__(
        self,
        documents: DataFrame,
        *columns: Column,
        shard_bytes: int = SHARD_BYTES,
        min_bytes: int = _MIN_SHARD_BYTES,
    ):
        df = documents.select(
            col("doc_id").cast("long"), null_to_empty("text").alias("text"), *columns
        )
        df = df.where("doc_id IS NOT NULL")
        self.documents, self.bytes = df.selectExpr(
            "count(*)", "coalesce(sum(octet_length(text)), 0)"
        ).first()
        total_bytes = self.bytes + _ROW_BYTES * self.documents
        self.count = num_shards = compute_task_count(
            documents.sparkSession, total_bytes, min_bytes, shard_bytes
        )
        # With an odd partition count, the modulo depends on all bytes of a key.
        self.parts = num_shards | 1
        self._rows = df.withColumn(
            "shard", pmod(xxhash64("doc_id"), lit(num_shards)).cast("int")
        )

    def map(
        self, func: Callable[[Shard], dict], schema: str, **replies: DataFrame
    ) -> DataFrame:
        """Apply ``func``, which returns the columns of ``schema``, to each shard. ``replies`` are keyed by topic."""
        num_partitions = self.parts
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_shard(rows: pa.Table, shard_replies: pa.Table | None) -> pa.Table:
            order = pc.sort_indices(
                rows, [(name, "ascending") for name in rows.column_names]
            ).to_numpy()
            first_indices = order[run_offsets(rows["doc_id"].to_numpy()[order])[:-1]]
            [batch] = rows.take(first_indices).combine_chunks().to_batches()
            return pa.table(
                func(
                    Shard(
                        batch["shard"][0].as_py(), batch, num_partitions, shard_replies
                    )
                ),
                arrow_schema,
            )

        shards = self._rows.groupBy("shard")
        if not replies:
            return shards.applyInArrow(lambda rows: process_shard(rows, None), schema)
        replies_df = union_all(
            df.withColumn("topic", lit(topic)) for topic, df in replies.items()
        )
        return shards.cogroup(replies_df.groupBy("shard")).applyInArrow(
            process_shard, schema
        )

    def census(
        self,
        count_keys: Callable[[Shard], tuple[np.ndarray, np.ndarray]],
        width: int = 8,
        **replies: DataFrame,
    ) -> KeyCounts | TwoStageKeyCounts:
        """Count keys across the corpus. ``count_keys`` returns a shard's distinct 64-bit keys and their counts.

        Only the low ``width`` bytes of a key are shuffled. Keys in one partition that collide on those bytes are
        counted together. With five bytes of a hash, the probability is about one in a million at any corpus size.
        """

        def build_reports(shard: Shard) -> dict:
            keys, counts = count_keys(shard)
            order, partition_ids = _partition_keys(keys, shard.parts)
            return _pack_reports(
                shard.number,
                partition_ids,
                keys[order],
                counts[order].astype(np.uint32),
                width,
            )

        direct = KeyCounts(
            self.map(build_reports, _REPORTS_SCHEMA, **replies), width, self.parts
        )
        return (
            direct
            if self.count <= FAN_IN
            else TwoStageKeyCounts(direct, lanes=math.ceil(self.count / FAN_IN))
        )


@dataclass(frozen=True)
class KeyCounts:
    """The key counts reported by all shards."""

    reports: DataFrame
    width: int
    parts: int

    def totals(
        self, encode_counts: Callable[[np.ndarray], np.ndarray] = np.asarray
    ) -> DataFrame:
        """Return replies with each key's corpus-wide count, as a 64-bit number or as encoded by ``encode_counts``."""
        width = self.width

        def reply_with_totals(reports: pa.Table) -> pa.Table:
            keys, counts, offsets = _unpack_reports(reports, width)
            _, totals, inverse = sum_by_key(keys, counts)
            return _build_replies(reports, encode_counts(totals)[inverse], offsets)

        return self.reports.groupBy("part").applyInArrow(
            reply_with_totals, _REPLIES_SCHEMA
        )

    def table(self) -> DataFrame:
        """Return ``(key, count)`` for the whole corpus."""
        width = self.width

        def sum_counts(reports: pa.Table) -> pa.Table:
            keys, totals, _ = sum_by_key(*_unpack_reports(reports, width)[:2])
            return pa.table({"key": keys, "count": totals})

        return self.reports.groupBy("part").applyInArrow(
            sum_counts, "key bigint, count bigint"
        )

    def lookup(self, values: DataFrame) -> DataFrame:
        """Return replies from a ``(key, value)`` table of fixed-size binary values. Keys must fit ``width`` bytes."""
        width = self.width

        def reply_with_values(reports: pa.Table, entries: pa.Table) -> pa.Table:
            if not reports.num_rows:
                return _build_replies(reports, np.empty(0), np.zeros(1))
            keys, _, offsets = _unpack_reports(reports, width)
            rows = to_byte_buffer(entries["value"].combine_chunks())[0].reshape(
                entries.num_rows, -1
            )
            return _build_replies(
                reports,
                rows[pc.index_in(keys, entries["key"].combine_chunks()).to_numpy()],
                offsets,
            )

        lookup_df = values.select(
            "key", "value", pmod("key", lit(self.parts)).cast("int").alias("part")
        )
        return (
            self.reports.groupBy("part")
            .cogroup(lookup_df.groupBy("part"))
            .applyInArrow(reply_with_values, _REPLIES_SCHEMA)
        )


class TwoStageKeyCounts:
    """Equivalent to ``KeyCounts``, but pre-aggregated so a partition receives a key once per lane (group of shards).

    Each lane has one relay per ``lanes`` consecutive partitions, so a relay handles about as many keys as one shard.
    """

    def __init__(self, direct: KeyCounts, lanes: int):
        width = direct.width
        schema = to_arrow_schema(StructType.fromDDL(_REPORTS_SCHEMA))

        def combine_reports(reports: pa.Table) -> pa.Table:
            partition_ids, keys, totals, _, _ = _aggregate_reports(reports, width)
            return pa.table(
                _pack_reports(
                    reports["relay"][0].as_py(), partition_ids, keys, totals, width
                ),
                schema,
            )

        relay_id = expr(f"int(part div {lanes} * {lanes} + shard % {lanes})")
        self._reports = direct.reports.withColumn("relay", relay_id)
        self._relays = KeyCounts(
            self._reports.groupBy("relay").applyInArrow(
                combine_reports, _REPORTS_SCHEMA
            ),
            width,
            direct.parts,
        )

    def totals(
        self, encode_counts: Callable[[np.ndarray], np.ndarray] = np.asarray
    ) -> DataFrame:
        return self._handed_back(self._relays.totals(encode_counts))

    def table(self) -> DataFrame:
        return self._relays.table()

    def lookup(self, values: DataFrame) -> DataFrame:
        return self._handed_back(self._relays.lookup(values))

    def _handed_back(self, replies: DataFrame) -> DataFrame:
        width = self._relays.width

        def fan_out(reports: pa.Table, relay_replies: pa.Table) -> pa.Table:
            _, keys, _, inverse, offsets = _aggregate_reports(reports, width)
            values = to_byte_buffer(
                relay_replies.sort_by("part")["values"].combine_chunks()
            )[0].reshape(len(keys), -1)
            return _build_replies(reports, values[inverse], offsets)

        return (
            self._reports.groupBy("relay")
            .cogroup(replies.groupBy("shard"))
            .applyInArrow(fan_out, _REPLIES_SCHEMA)
        )


def _aggregate_reports(reports: pa.Table, width: int) -> tuple[np.ndarray, ...]:
    """Sum the reported counts by ``(partition, key)``.

    Returns the partitions, keys and totals of the sorted distinct pairs, each reported key's index among those pairs,
    and the report offsets.
    """
    keys, counts, offsets = _unpack_reports(reports, width)
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    partition_ids = np.repeat(
        reports["part"].to_numpy().astype(np.int64), np.diff(offsets)
    )
    pairs, totals, inverse = sum_by_key(
        partition_ids * len(unique_keys) + key_indices, counts
    )
    return (
        pairs // len(unique_keys),
        unique_keys[pairs % len(unique_keys)],
        totals,
        inverse,
        offsets,
    )


def _partition_keys(
    keys: np.ndarray, num_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort the keys by partition, and the partition ids in that order."""
    partition_ids = (keys.astype(np.uint64) % np.uint64(num_partitions)).astype(
        np.min_scalar_type(num_partitions)
    )
    order = np.argsort(partition_ids, kind="stable")
    return order, partition_ids[order]


def _pack_reports(
    sender_id: int,
    partition_ids: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    width: int,
) -> dict:
    """Pack keys and counts into one report per partition. The inputs must be sorted by partition."""
    offsets = run_offsets(partition_ids)
    return {
        "shard": np.full(len(offsets) - 1, sender_id),
        "part": partition_ids[offsets[:-1]],
        "keys": to_binary_array(
            keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width], offsets
        ),
        "counts": to_binary_array(counts, offsets),
    }


def _unpack_reports(
    reports: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(reports["keys"].combine_chunks())
    keys = np.zeros((len(data) // width, 8), np.uint8)
    keys[:, :width] = data.reshape(-1, width)
    # Counts are four bytes wide in shard reports and eight in relay reports.
    counts = to_byte_buffer(reports["counts"].combine_chunks())[0]
    return (
        keys.view("<i8").ravel(),
        counts.view(f"u{len(counts) // len(keys)}"),
        offsets // width,
    )


def _build_replies(
    reports: pa.Table, values: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "shard": reports["shard"],
            "part": reports["part"],
            "values": to_binary_array(values, offsets),
        }
    )
