"""Exact Jaccard self-join on word shingles using vertical partitioning (Rong et al., "FS-Join", 2017).

Shingles are globally ordered, rarest first, and range-partitioned into fragments. Each document's set is split into
one segment per fragment. A pair's overlap is counted per fragment and then summed.

Prefix filtering limits candidates to pairs that share a prefix shingle, and positional and parity-sketch bounds prune
most of those. Shingles unique to one document sort first and cannot match, so only their count is kept, which
eliminates most documents early. Identical sets are deduplicated before the join.

A document's set consists of its distinct five-word shingles, tokenized on ASCII whitespace with A-Z lowercased; a
shorter text is a single shingle. Shingles are compared by 57-bit hash. Null or blank text has no shingles and matches
nothing. Rows with a null ``doc_id`` are dropped, and for duplicate ids the first text in byte order is used. Texts are
never truncated, and empty input produces no rows.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    flatten,
    floor,
    least,
    max_by,
    posexplode_outer,
    shiftright,
    struct,
)

from storelens.llm.arrays import (
    encode,
    hash_strings,
    split_lowercase_words,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from storelens.llm.components import find_connected_components
from storelens.llm.scratch import Scratch
from storelens.llm.shards import SHARD_BYTES, Shard, ShardedCorpus
from storelens.operators.frames import materialize
from storelens.operators.joins import balanced_join

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD_PERCENT = 80
# A shingle's sort key packs the bit length of its document frequency (high bits) and its hash (low bits).
_HASH_BITS = 57
# Sort keys that agree above this bit form one fragment, which covers a quarter of a frequency class.
_FRAGMENT_BITS = 55
_SKETCH_WORDS = 4
_SHINGLE_SETS_SCHEMA = "doc_id bigint, size bigint, digest binary, sketch array<bigint>, segments array<array<bigint>>"


def find_similar_pairs(
    documents: DataFrame,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    words: int = SHINGLE_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``(doc_id, other_id, jaccard)``, smaller id first, for pairs with similarity of at least ``percent``.

    Documents with identical sets are each paired with the smallest id among them, which represents them in all other
    pairs. Output size is quadratic in the number of distinct near-duplicates in a cluster; ``cluster_near_duplicates``
    avoids this.
    """
    with Scratch(documents.sparkSession) as scratch:
        members, sets = _deduplicate_shingle_sets(
            scratch, ShardedCorpus(documents, shard_bytes=shard_bytes), percent, words
        )
        prefixes = _explode_prefixes(sets.withColumn("group", col("id")), percent)
        edges = _links(
            scratch, _find_cross_group_pairs(scratch, prefixes, percent), sets, percent
        )
        near_duplicates = edges.selectExpr(
            "least(a, b) AS doc_id", "greatest(a, b) AS other_id", "jaccard"
        )
        return materialize(
            near_duplicates.union(
                members.filter("id <> doc_id").selectExpr("id", "doc_id", "1D")
            )
        )


def cluster_near_duplicates(
    documents: DataFrame,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    words: int = SHINGLE_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Documents sharing a prefix shingle are first compared with a single pivot, which merges groups of any size in
    linear time. All remaining cross-group candidate pairs are then verified, so no connection is missed.
    """
    with Scratch(documents.sparkSession) as scratch:
        members, sets = _deduplicate_shingle_sets(
            scratch, ShardedCorpus(documents, shard_bytes=shard_bytes), percent, words
        )
        pivot_edges = _links(
            scratch,
            _find_pivot_pairs(_explode_prefixes(sets, percent), percent),
            sets,
            percent,
        )
        groups = scratch.store(
            _merge_groups(
                sets.selectExpr("id", "id AS group"),
                find_connected_components(scratch, pivot_edges),
            )
        )
        candidates = _find_cross_group_pairs(
            scratch, _explode_prefixes(sets, percent, groups), percent
        )
        cross_group_edges = _links(scratch, candidates, sets, percent).selectExpr(
            "group_a AS a", "group_b AS b"
        )
        groups = scratch.store(
            _merge_groups(groups, find_connected_components(scratch, cross_group_edges))
        )
        labelled = balanced_join(members, groups, ["id"], "left")
        return materialize(
            labelled.selectExpr(
                "doc_id", "size AS n_shingles", "coalesce(group, id) AS component_id"
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    percent: int = SIMILARITY_THRESHOLD_PERCENT,
    words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep only the rows with the smallest ``doc_id`` in each near-duplicate cluster."""
    representatives = cluster_near_duplicates(documents, percent, words).filter(
        "doc_id = component_id"
    )
    return documents.join(representatives, "doc_id", "left_semi")


def _deduplicate_shingle_sets(
    scratch: Scratch, corpus: ShardedCorpus, percent: int, words: int
) -> tuple[DataFrame, DataFrame]:
    """Build shingle sets and deduplicate identical ones.

    Returns a ``(doc_id, size, id)`` mapping from every document to its representative, and the distinct sets
    ``(id, size, sketch, segments)`` that could have a match.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity has to be above 0 and at most 100 percent")

    def count_doc_freqs(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        return _build_postings(shard.rows["text"], words)[:2]

    # Overcounting is safe: it only changes a shingle's sort position, consistently across all documents.
    freq_classes = corpus.census(count_doc_freqs, width=5).totals(
        lambda totals: np.frexp(totals)[1].astype(np.uint8)
    )
    records = scratch.store(
        corpus.map(
            partial(_build_ordered_sets, percent=percent, words=words),
            _SHINGLE_SETS_SCHEMA,
            classes=freq_classes,
        )
    )
    candidates = records.filter("digest IS NOT NULL")
    set_aggs = (first(name).alias(name) for name in ("size", "sketch", "segments"))
    sets = scratch.store(
        candidates.groupBy("digest").agg(F.min("doc_id").alias("id"), *set_aggs)
    )
    members = balanced_join(
        candidates.select("doc_id", "size", "digest"),
        sets.select("digest", "id"),
        ["digest"],
    )
    singletons = records.filter("digest IS NULL").selectExpr(
        "doc_id", "size", "doc_id AS id"
    )
    return members.drop("digest").unionByName(singletons), sets.drop("digest")


def _build_postings(
    texts: pa.Array, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index: sorted distinct shingle hashes, document frequencies and concatenated posting lists."""
    tokens = split_lowercase_words(texts)
    encoded = encode(tokens.values, tokens.offsets.to_numpy())
    hashes = hash_strings(encoded.distinct)[encoded.ids]
    lengths = np.diff(encoded.offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - words + 1, 1), 0)
    starts = concat_ranges(encoded.offsets[:-1], counts)
    doc_indices = np.repeat(np.arange(len(texts)), counts)
    doc_lengths = lengths[doc_indices]
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(words):
        shingles = mix64(
            shingles
            + np.where(
                offset < doc_lengths, hashes.take(starts + offset, mode="clip"), 0
            )
        )
    shingles >>= 64 - _HASH_BITS
    unique_shingles, shingle_indices = np.unique(shingles, return_inverse=True)
    postings = np.sort(shingle_indices << 32 | doc_indices)
    postings = postings[run_offsets(postings)[:-1]]
    return (
        unique_shingles,
        np.bincount(postings >> 32, minlength=len(unique_shingles)),
        postings & 0xFFFFFFFF,
    )


def _build_ordered_sets(shard: Shard, percent: int, words: int) -> dict:
    """Split each document's shared shingles into sorted segments, unless there are too few to meet the threshold."""
    n_docs = shard.rows.num_rows
    shingles, doc_freqs, doc_indices = _build_postings(shard.rows["text"], words)
    freq_classes = shard.reply("classes", shingles, np.uint8).astype(np.int64)
    sort_keys = np.repeat(
        freq_classes << _HASH_BITS | shingles.astype(np.int64), doc_freqs
    )
    sizes = np.bincount(doc_indices, minlength=n_docs)
    is_shared = np.repeat(freq_classes > 1, doc_freqs)
    is_candidate = (sizes > 0) & (
        100 * np.bincount(doc_indices[is_shared], minlength=n_docs) >= percent * sizes
    )
    selected = np.flatnonzero(is_shared & is_candidate[doc_indices])
    selected = selected[np.lexsort((sort_keys[selected], doc_indices[selected]))]
    sort_keys, doc_indices = sort_keys[selected], doc_indices[selected]

    doc_offsets = sizes_to_offsets(np.bincount(doc_indices, minlength=n_docs))
    segment_offsets = run_offsets(doc_indices, sort_keys >> _FRAGMENT_BITS)
    sketches = np.zeros((n_docs, _SKETCH_WORDS), np.int64)
    np.bitwise_xor.at(
        sketches,
        (doc_indices, (sort_keys >> 6) % _SKETCH_WORDS),
        np.int64(1) << (sort_keys & 63),
    )
    return {
        "doc_id": shard.rows["doc_id"],
        "size": sizes,
        "digest": [
            _set_digest(doc_id, size, sort_keys[start:end]) if end > start else None
            for doc_id, size, start, end in zip(
                shard.rows["doc_id"].to_pylist(), sizes, doc_offsets, doc_offsets[1:]
            )
        ],
        "sketch": pa.ListArray.from_arrays(
            np.arange(n_docs + 1) * _SKETCH_WORDS, sketches.ravel()
        ),
        "segments": pa.ListArray.from_arrays(
            np.searchsorted(segment_offsets, doc_offsets),
            pa.ListArray.from_arrays(segment_offsets, sort_keys),
        ),
    }


def _set_digest(doc_id: int, size: int, shared_keys: np.ndarray) -> bytes:
    """Return a set's deduplication key. A set with a unique shingle has no duplicates, so it is keyed by ``doc_id``."""
    return (
        xxhash.xxh3_128_digest(shared_keys.tobytes())
        if len(shared_keys) == size
        else doc_id.to_bytes(8, signed=True)
    )


def _explode_prefixes(
    sets: DataFrame, percent: int, groups: DataFrame | None = None
) -> DataFrame:
    """Explode each set into one row per prefix ``shingle``.

    ``shared`` is the set's number of shared shingles, and ``rest`` is the number from this shingle onwards.
    """
    sets = sets.withColumn("shared", F.size(flatten("segments")))
    prefix_length = col("shared") - ceil(col("size") * percent / 100).cast("int") + 1
    sets = sets.withColumn(
        "prefix", F.slice(flatten("segments"), 1, prefix_length)
    ).drop("segments")
    if groups is not None:
        sets = sets.join(groups, "id")
    exploded = sets.select("*", posexplode_outer("prefix").alias("at", "shingle"))
    return exploded.withColumn("rest", expr("shared - at")).drop("prefix", "at")


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    return (100 + percent) * overlap.cast("long") >= percent * (size + other_size)


def _find_pivot_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return candidates ``(a, b)`` pairing each set with the pivot of each of its prefix shingles.

    A shingle's pivot is the set with the smallest fraction of its shingles ordered before that one.
    """
    postings = prefixes.select("shingle", "id", "size", "rest")
    pivot = F.min(struct(expr("-rest / size"), "id", "size", "rest")).alias("centre")
    pivots = (
        postings.groupBy("shingle")
        .agg(pivot, count("*").alias("holders"))
        .filter("holders > 1")
    )
    return (
        balanced_join(postings, pivots, ["shingle"])
        .filter("id <> centre.id")
        .filter(
            _meets_threshold(
                least("rest", "centre.rest"), col("size"), col("centre.size"), percent
            )
        )
        .selectExpr("id AS a", "centre.id AS b")
    )


def _find_cross_group_pairs(
    scratch: Scratch, prefixes: DataFrame, percent: int
) -> DataFrame:
    """Return cross-group candidates ``(a, b, group_a, group_b)`` that share a prefix shingle and pass the bounds.

    A shingle's largest group appears on only one side of the join, so its members are never joined to each other.
    At a similar pair's first common shingle, the smaller set must also be ``early``: it has enough remaining shingles
    to match a set of its own size. Two non-early rows are therefore never joined either, which prunes pages that
    share boilerplate but too little other content.
    """
    prefixes = prefixes.withColumn(
        "early", _meets_threshold(col("rest"), col("size"), col("size"), percent)
    )
    cross_group_shingles = scratch.store(
        prefixes.groupBy("shingle", "group")
        .agg(count("*").alias("count"), bool_or("early").alias("early"))
        .groupBy("shingle")
        .agg(
            max_by("group", "count").alias("largest"),
            expr("count(*) > 1 AND bool_or(early) AS open"),
        )
        .filter("open")
    )
    postings = scratch.store(balanced_join(prefixes, cross_group_shingles, ["shingle"]))
    fields = struct(
        "size",
        "shared",
        "rest",
        "sketch",
        "group",
        expr("group = largest").alias("in_largest"),
    )
    left = postings.filter("group <> largest").select(
        "shingle", "early", col("id").alias("a"), fields.alias("x")
    )
    early_join_key = expr(
        "explode(if(early, array(true, false), array(true))) AS early"
    )
    right = postings.select(
        "shingle", early_join_key, col("id").alias("b"), fields.alias("y")
    )
    # Each differing bit in the parity sketches implies at least one shingle in the sets' symmetric difference.
    hamming_distance = reduce(
        add,
        (
            expr(f"bit_count(x.sketch[{i}] ^ y.sketch[{i}])")
            for i in range(_SKETCH_WORDS)
        ),
    )
    # The positional bound (rest) holds at the pair's first common shingle, and one passing row is enough.
    max_overlap = least(
        "x.rest", "y.rest", floor((expr("x.shared + y.shared") - hamming_distance) / 2)
    )
    return (
        balanced_join(left, right, ["shingle", "early"], many_to_many=True)
        .filter("y.in_largest OR x.group < y.group")
        .filter(_meets_threshold(max_overlap, col("x.size"), col("y.size"), percent))
        .selectExpr(
            "greatest(a, b) AS a",
            "least(a, b) AS b",
            "greatest(x.group, y.group) AS group_a",
            "least(x.group, y.group) AS group_b",
        )
    )


def _links(
    scratch: Scratch, candidates: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Verify candidates by summing per-fragment overlaps, returning distinct matching pairs with their ``jaccard``."""
    pairs = scratch.store(candidates.distinct())

    def explode_segments(df: DataFrame, side: str) -> DataFrame:
        segments = df.withColumn(f"segment_{side}", explode("segments")).drop(
            "segments"
        )
        fragment = shiftright(col(f"segment_{side}")[0], _FRAGMENT_BITS)
        return segments.withColumn("fragment", fragment).withColumnRenamed(
            "size", f"size_{side}"
        )

    left = explode_segments(sets.selectExpr("id AS a", "size", "segments"), "a")
    right = explode_segments(
        balanced_join(pairs, sets.selectExpr("id AS b", "size", "segments"), ["b"]), "b"
    )
    return (
        left.join(right, ["fragment", "a"])
        .groupBy(*pairs.columns, "size_a", "size_b")
        .agg(F.sum(F.size(array_intersect("segment_a", "segment_b"))).alias("overlap"))
        .filter(_meets_threshold(col("overlap"), col("size_a"), col("size_b"), percent))
        .selectExpr(*pairs.columns, "overlap / (size_a + size_b - overlap) AS jaccard")
    )


def _merge_groups(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``(id, group)`` with each group relabelled to its component root, if it has one."""
    joined = balanced_join(
        groups, roots.withColumnRenamed("node", "group"), ["group"], "left"
    )
    return joined.selectExpr("id", "coalesce(root, group) AS group")
