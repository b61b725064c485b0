"""Exact lexical search over a persisted inverted index, reading only the postings of the query terms.

Chunks are assigned to blocks, with chunks from the same file kept adjacent. Each token has one posting list per block,
stored with its maximum weight in that block and partitioned by token hash bucket (the ``shelf`` column). The maximum
weights give an upper bound on the score of any chunk in a block (Ding and Suel, "Faster Top-k Document Retrieval Using
Block-Max Indexes", 2011). A query first scores the blocks with the highest bounds to get a top-k score threshold, then
scores only the blocks whose bound reaches that threshold.

Each batch of changes adds a segment containing postings for new texts, in new blocks, and retractions (postings with
negated weights) for replaced or deleted texts. A retraction has the same token and block as the posting it cancels,
so a search picks it up without any extra reads.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from posixpath import basename
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    log1p,
    pmod,
    row_number,
    signum,
    transform,
)

from storelens import folders
from storelens.functions.text import extract_keywords, tokens
from storelens.functions.vectors import SparseTermMatrix
from storelens.operators.frames import materialize, create_local_df, union_all
from storelens.operators.joins import (
    balanced_join,
    collect_distinct_values,
    isin_literals,
    push_down_key_filter,
)
from storelens.operators.matching import TIE_DECIMALS, token_product, top_k_matches
from storelens.plans.search.exact import DEFAULT_TOP_K, DISPLAY_COLUMNS
from storelens.plans.search.synced import IncrementalIndex
from storelens.sources.keyed_table import ExpirationResult
from storelens.sources.tables import Source, read_table
from storelens.sources.workspace import Workspace

INVERTED_INDEX = "inverted_index"
CHUNKS_PER_BLOCK = 256
# A new segment is merged with the preceding one until that one is more than this many times as large. This keeps both
# the segment count and the number of times a posting is rewritten logarithmic.
SEGMENT_RATIO = 3

_MAX_BUCKETS = 4096
# In keyword search, a term's presence counts this many times as much as the maximum normalized term weight.
_PRESENCE_OFFSET = 4
_SEGMENTS_SCHEMA = "name string, shelves int, texts bigint, chunks bigint"
_ENTRIES_FIELD = "entries array<struct<chunk_id: string, weight: double>>"
_POSTINGS_SCHEMA = f"token string, block bigint, top double, holders bigint, {_ENTRIES_FIELD}, shelf int"


class Segment(NamedTuple):
    """A directory of postings for at most ``texts`` texts; ``chunks`` is the index size as of this segment."""

    name: str
    shelves: int
    texts: int
    chunks: int


class InvertedIndex(IncrementalIndex):
    """An inverted index over the tokens of ``chunk_to_embed``.

    Each version's segment list is committed with its chunks, so an interrupted write leaves the previous version
    searchable.
    """

    _DERIVED, _PLACE = "block bigint", ("block",)

    def __init__(
        self,
        workspace: Workspace,
        name: str = INVERTED_INDEX,
        block_chunks: int = CHUNKS_PER_BLOCK,
    ) -> None:
        super().__init__(workspace, name)
        self._folder = f"{workspace.path(name)}/postings"
        self._block_chunks = block_chunks

    def search(
        self, questions: DataFrame, k: int = DEFAULT_TOP_K, version: int | None = None
    ) -> DataFrame:
        """Return up to ``k`` chunks sharing tokens with each ``query_text``, by cosine similarity of token counts."""
        version = self._kept(version)
        terms = materialize(
            _compute_normalized_term_weights(
                questions.select("question_id", tokens("query_text").alias("tokens"))
            )
        )
        return _best(terms, self.postings(terms, version), self.read(version), k)

    def search_keywords(
        self, questions: DataFrame, k: int = DEFAULT_TOP_K, version: int | None = None
    ) -> DataFrame:
        """Return up to ``k`` chunks matching each question's keywords, weighted by inverse document frequency."""
        version = self._kept(version)
        keywords = materialize(
            questions.select(
                "question_id", explode(extract_keywords("query_text")).alias("token")
            )
        )
        postings = self.postings(keywords, version)
        num_chunks = self.segments(version)[-1].chunks
        doc_freqs = (
            postings.groupBy("token")
            .agg(F.sum("holders").alias("holders"))
            .filter("holders > 0")
        )
        idf = materialize(
            doc_freqs.select(
                "token", log1p(num_chunks / col("holders")).alias("weight")
            )
        )
        boosted_entries = transform(
            "entries",
            lambda entry: entry.withField(
                "weight", _add_presence_offset(entry["weight"])
            ),
        )
        postings = postings.withColumns(
            {"top": _add_presence_offset(col("top")), "entries": boosted_entries}
        )
        return _best(
            materialize(balanced_join(keywords, idf, ["token"])),
            postings,
            self.read(version),
            k,
        )

    def postings(
        self, terms: DataFrame | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the postings for each ``token`` in ``terms`` (default: all), pruning other partitions and pages."""
        segments = self.segments(version)
        if terms is None:
            return union_all(map(self._read, segments))
        # Bucket counts are powers of two, so a token's bucket out of _MAX_BUCKETS gives its bucket in every segment.
        buckets = collect_distinct_values(
            terms, _get_token_bucket(_MAX_BUCKETS), _MAX_BUCKETS
        )
        pruned = union_all(
            self._read(segment).filter(
                isin_literals(
                    "shelf", sorted({bucket % segment.shelves for bucket in buckets})
                )
            )
            for segment in segments
        )
        return balanced_join(
            push_down_key_filter(pruned, terms, "token"),
            terms.select("token").distinct(),
            ["token"],
        )

    def segments(self, version: int | None = None) -> list[Segment]:
        """Return the segments of a retained version (default: latest), oldest and largest first."""
        segments_df = self._table.read_attached(
            self._kept(version), "segments", _SEGMENTS_SCHEMA
        )
        return sorted(Segment(*row) for row in segments_df.collect())

    def _kept(self, version: int | None) -> int:
        if not (versions := self.versions()):
            raise LookupError(f"{self.workspace.path(self.name)} has not been built")
        return versions[-1] if version is None else self._table.require(version)

    def _read(self, segment: Segment) -> DataFrame:
        return self.workspace.spark.read.schema(_POSTINGS_SCHEMA).parquet(
            f"{self._folder}/{segment.name}"
        )

    def _commit(self, updates: DataFrame, batch_id: int) -> None:
        new_block = f"xxhash64({batch_id}, monotonically_increasing_id() div {self._block_chunks})"
        block = expr(
            f"CASE WHEN deleted THEN NULL WHEN same_text THEN stored.block ELSE {new_block} END"
        )
        ordered = materialize(updates).orderBy(
            "deleted", "same_text", "source_file", "chunk_id"
        )
        rows = materialize(ordered.withColumn("block", block))
        insertion = "struct(block, chunk_to_embed, 1 AS sign)"
        retraction = "struct(stored.block AS block, stored.chunk_to_embed AS chunk_to_embed, -1 AS sign)"
        deltas = rows.filter("NOT block <=> stored.block").selectExpr(
            "chunk_id", f"inline(array({insertion}, {retraction}))"
        )
        segments = self._extended(
            self.segments(batch_id - 1) if batch_id else [],
            deltas.filter("block IS NOT NULL"),
        )
        self._table.upsert(
            rows,
            batch_id,
            segments=create_local_df(
                self.workspace.spark, segments, _SEGMENTS_SCHEMA
            ).coalesce(1),
        )

    def _extended(
        self, segments: Sequence[Segment], signed: DataFrame
    ) -> list[Segment]:
        """Write a segment of insertions (``sign`` 1) and retractions (-1), and return the updated segment list."""
        retained, to_merge = list(segments), []
        num_texts, chunk_delta = signed.selectExpr(
            "count(*)", "coalesce(sum(sign), 0)"
        ).first()
        if retained and not num_texts:
            return retained
        num_chunks = chunk_delta + (retained[-1].chunks if retained else 0)
        while retained and retained[-1].texts <= SEGMENT_RATIO * num_texts:
            to_merge.append(retained.pop())
            num_texts += to_merge[-1].texts
        # When all segments are merged, every retraction cancels its posting and only live chunks remain.
        num_texts = num_texts if retained else num_chunks
        num_buckets = min(1 << (math.isqrt(num_texts) // 8).bit_length(), _MAX_BUCKETS)
        with folders.new_version(
            self.workspace.spark, self._folder, self._table.last_batch() + 1
        ) as path:
            postings = _build_postings(
                signed, list(map(self._read, to_merge)), num_buckets
            )
            postings.write.parquet(path, partitionBy="shelf", compression="zstd")
        return [*retained, Segment(basename(path), num_buckets, num_texts, num_chunks)]

    def _expire(self, keep: int) -> ExpirationResult:
        spark, result = self.workspace.spark, super()._expire(keep)
        referenced_segments = {
            segment.name
            for version in result.kept
            for segment in self.segments(version)
        }
        return result.after_removing(
            spark,
            self._folder,
            lambda folder: basename(folder.path) in referenced_segments,
        )


def refresh_inverted_index(
    spark: SparkSession, source: Source, workspace: Workspace
) -> InvertedIndex:
    """Return the workspace's inverted index after merging any new rows from the change feed."""
    changes = read_table(spark, source, "chunk_changes")
    index = InvertedIndex(workspace)
    # The feed is append-only, so its row count identifies its state, and the count is available from file metadata.
    marker_path = f"{workspace.path(index.name)}/_MERGED_{changes.count()}_ROWS"
    if not folders.exists(spark, marker_path):
        index.merge(changes, maybe_replayed=bool(index.versions()))
        folders.touch(spark, marker_path)
    return index


def search_inverted_index(
    spark: SparkSession,
    source: Source,
    workspace: Workspace | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Build or refresh the inverted index and search it, returning the same hits as ``text_search``."""
    index = refresh_inverted_index(spark, source, workspace or Workspace.scratch(spark))
    return index.search(read_table(spark, source, "eval_questions"), k)


def _build_postings(
    signed: DataFrame, to_merge: Sequence[DataFrame], num_buckets: int
) -> DataFrame:
    """Build a segment's posting lists. Block size is bounded, so frequent tokens cannot create skewed groups."""
    keys = ["shelf", "token", "block"]
    tokenized = signed.select(
        "block", "chunk_id", "sign", tokens("chunk_to_embed").alias("tokens")
    )
    # Materialize so that sampling for range partitioning does not tokenize every text a second time.
    new_postings = materialize(
        tokenized.mapInArrow(
            _invert_batches, f"token string, block bigint, {_ENTRIES_FIELD}"
        )
    )
    postings = union_all(
        [new_postings, *(segment.select(new_postings.columns) for segment in to_merge)]
    )
    postings = postings.withColumn(
        "shelf", _get_token_bucket(num_buckets)
    ).repartitionByRange(*keys)
    if to_merge:
        entries = postings.selectExpr(*keys, "inline(entries)")
        entries = (
            entries.groupBy(*keys, "chunk_id")
            .agg(F.sum("weight").alias("weight"))
            .filter("weight <> 0")
        )
        postings = entries.selectExpr(
            *keys, "array(struct(chunk_id, weight)) AS entries"
        )
    merged = postings.groupBy(keys).agg(
        expr("flatten(collect_list(entries)) AS entries")
    )
    doc_freq = "aggregate(entries.weight, 0L, (held, weight) -> held + bigint(sign(weight))) AS holders"
    return merged.selectExpr(
        *keys, "array_max(entries.weight) AS top", doc_freq, "entries"
    ).sortWithinPartitions(keys)


def _invert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each batch's ``entries`` by token and block. A block's chunks are co-located, so tasks emit few lists."""
    for batch in batches:
        batch = batch.sort_by("block")
        matrix = SparseTermMatrix.of(batch["tokens"]).unit()
        if not len(matrix.row):
            continue
        blocks = batch["block"].to_numpy()[matrix.row]
        weights = batch["sign"].to_numpy()[matrix.row] * matrix.weight
        starts = np.flatnonzero(
            np.r_[
                True,
                (matrix.term[1:] != matrix.term[:-1]) | (blocks[1:] != blocks[:-1]),
            ]
        )
        entries = pa.StructArray.from_arrays(
            [batch["chunk_id"].take(matrix.row), weights], ["chunk_id", "weight"]
        )
        posting_lists = pa.ListArray.from_arrays(np.r_[starts, len(entries)], entries)
        columns = [
            matrix.terms.take(matrix.term[starts]),
            blocks[starts],
            posting_lists,
        ]
        yield pa.record_batch(columns, ["token", "block", "entries"])


def _best(
    terms: DataFrame, postings: DataFrame, chunks: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` chunks per question by the dot product of query and chunk term weights."""
    features = expr("collect_list(struct(token, weight)) AS features")
    query_vectors = terms.groupBy("question_id").agg(features)
    matches = balanced_join(
        postings.filter("top > 0").select("token", "block", "top"),
        terms,
        ["token"],
        many_to_many=True,
    )
    bounds = materialize(
        matches.groupBy("question_id", "block").agg(expr("sum(weight * top) AS bound"))
    )

    def score_blocks(candidates: DataFrame) -> DataFrame:
        candidates = materialize(
            balanced_join(
                candidates.select("question_id", "block"),
                query_vectors,
                ["question_id"],
            )
        )
        chunk_vectors = (
            push_down_key_filter(postings, candidates, "block")
            .repartition("block")
            .selectExpr("block", "token", "inline(entries)")
            .groupBy("chunk_id", "block")
            .agg(features, expr("min(weight) < 0 AS retracted"))
            .filter("NOT retracted")
            .selectExpr("chunk_id", "block", "features", "block AS home")
        )
        return top_k_matches(candidates, chunk_vectors, token_product, k).filter(
            "score > 0"
        )

    block_rank = row_number().over(
        Window.partitionBy("question_id").orderBy(desc("bound"), "block")
    )
    initial_hits = score_blocks(
        bounds.withColumn("promise", block_rank).filter(col("promise") <= k)
    )
    thresholds = materialize(
        initial_hits.filter(col("hit_rank") == k).select("question_id", "score")
    )
    meets_threshold = f"score IS NULL OR bound >= score - 2e-{TIE_DECIMALS}"
    hits = score_blocks(
        balanced_join(bounds, thresholds, ["question_id"], "left").filter(
            meets_threshold
        )
    )
    hits = materialize(hits.withColumnRenamed("home", "block"))
    display_df = push_down_key_filter(chunks, hits, "block").select(
        "chunk_id", *DISPLAY_COLUMNS
    )
    return balanced_join(hits, display_df, ["chunk_id"]).select(
        "question_id", "hit_rank", "chunk_id", *DISPLAY_COLUMNS, "score"
    )


def _add_presence_offset(weight: Column) -> Column:
    return weight + _PRESENCE_OFFSET * signum(weight)


def _get_token_bucket(num_buckets: int) -> Column:
    return pmod(F.hash("token"), lit(num_buckets))


def _compute_normalized_term_weights(df: DataFrame) -> DataFrame:
    """Explode ``tokens`` into one row per distinct ``token``, with its L2-normalized count as ``weight``."""

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = SparseTermMatrix.of(batch["tokens"]).unit()
            rows = (
                batch.drop_columns("tokens")
                .take(matrix.row)
                .append_column("token", matrix.terms.take(matrix.term))
            )
            yield rows.append_column("weight", pa.array(matrix.weight))

    schema = (
        df.drop("tokens")
        .schema.toNullable()
        .add("token", "string")
        .add("weight", "double")
    )
    return df.mapInArrow(compute_weights, schema)
