"""Source divergence: compare each source's term distribution with its language overall and with other sources.

A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary consists of
the terms that meet a minimum document frequency. Smoothed term probabilities are stored as integers in parts per
billion, so results are exact and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lit, row_number

from storelens.llm.arrays import split_batches
from storelens.llm.columns import null_to_empty
from storelens.llm.scratch import Scratch
from storelens.llm.term_sort import count_terms
from storelens.operators.frames import materialize
from storelens.operators.joins import balanced_join

FEWEST_DOCUMENTS, SMOOTHING, TOP_TERMS = 30, 5, 50
PROBABILITY_SCALE = 1_000_000_000
# Approximate (sources, terms) per block. Each task compares two source blocks over one term block.
TILE_SHAPE = (128, 8192)

_SHARD_BYTES = 4 << 20
_GROUP_COLUMNS = ["lang", "source"]
_TERM_COUNTS_SCHEMA = (
    "lang string, source string, term string, occurrences bigint, documents bigint"
)


def term_counts(documents: DataFrame, shard_bytes: int = _SHARD_BYTES) -> DataFrame:
    """Count ``occurrences`` and document frequency (``documents``) per ``lang``, ``source`` and ``term``.

    Terms are counted map-side in shards of about ``shard_bytes``, so only the counts are shuffled.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(count_terms, split_batches(batches, shard_bytes))

    grouped = (
        _select_null_as_empty(documents, *_GROUP_COLUMNS, "text")
        .mapInArrow(count_partition, _TERM_COUNTS_SCHEMA)
        .groupBy(*_GROUP_COLUMNS, "term")
    )
    return grouped.agg(
        *(F.sum(name).alias(name) for name in ("occurrences", "documents"))
    )


def audit_sources(
    documents: DataFrame,
    min_doc_freq: int = FEWEST_DOCUMENTS,
    smoothing: int = SMOOTHING,
    top_terms: int = TOP_TERMS,
    tile: tuple[int, int] = TILE_SHAPE,
) -> DataFrame:
    """Compute pairwise source distances and each source's most overrepresented terms, per language.

    Returns ``(lang, source, part, item, value, rank)``. Given V vocabulary terms with N total occurrences in a source
    or language, a term's scaled probability is
    ``1 + PROBABILITY_SCALE * (occurrences + smoothing) // (N + smoothing * V)``.

    When ``part`` is 'pair', ``item`` is another source in the same language and ``value`` is the L1 distance between
    the two distributions. When ``part`` is 'term', ``item`` is one of the ``top_terms`` most overrepresented terms
    that occur in the source, and ``value`` is its source probability minus its language probability. ``rank`` starts
    at 1 and follows descending ``value``, with ties broken by ``item`` in byte order.

    A null ``text``, ``lang`` or ``source`` is treated as empty. Sources with no terms are still compared, and all
    distances are 0 if the vocabulary is empty. Texts and terms are never truncated. Every row counts as a document,
    including duplicates. Other columns are ignored, and empty input produces no rows.
    """
    if smoothing < 1:
        raise ValueError(
            "The smoothing has to be at least 1, or a source without terms would have no shares"
        )
    term_window = "OVER (PARTITION BY lang, term)"
    with Scratch(documents.sparkSession) as scratch:
        # Each term has one row per source here, so a window partition is no larger than one source's output.
        vocab_counts = scratch.store(
            term_counts(documents)
            .withColumn("documents", expr(f"sum(documents) {term_window}"))
            .selectExpr(
                "*",
                f"sum(occurrences) {term_window} AS in_language",
                f"source = min(source) {term_window} AS first",
            )
            .filter(col("documents") >= min_doc_freq)
        )
        sources = scratch.store(
            _compute_source_totals(
                _select_null_as_empty(documents, *_GROUP_COLUMNS).distinct(),
                vocab_counts,
            )
        )
        probs = balanced_join(vocab_counts, sources, _GROUP_COLUMNS).withColumn(
            "share", _smoothed_probability("occurrences", "total", smoothing)
        )
        prob_diff = col("share") - _smoothed_probability(
            "in_language", "language_total", smoothing
        )
        overrepresented = probs.select(
            *_GROUP_COLUMNS, col("term").alias("item"), prob_diff.alias("value")
        ).filter("value > 0")
        unseen_probs = sources.withColumn(
            "share", _smoothed_probability("0", "total", smoothing)
        )
        distances = _compute_pairwise_distances(
            probs.unionByName(unseen_probs, allowMissingColumns=True), *tile
        )
        top_terms_df = _rank_values(overrepresented, "term").filter(
            col("rank") <= top_terms
        )
        return materialize(_rank_values(distances, "pair").union(top_terms_df))


def _select_null_as_empty(documents: DataFrame, *columns: str) -> DataFrame:
    return documents.select([null_to_empty(name).alias(name) for name in columns])


def _compute_source_totals(sources: DataFrame, vocab_counts: DataFrame) -> DataFrame:
    """Compute each source's ``total`` occurrences, plus its language's total, vocabulary size and source count."""
    source_totals = (
        vocab_counts.unionByName(sources, allowMissingColumns=True)
        .groupBy(_GROUP_COLUMNS)
        .agg(
            expr("coalesce(sum(occurrences), 0) AS total"),
            count_if("first").alias("firsts"),
        )
    )
    lang_window = "OVER (PARTITION BY lang)"
    return source_totals.selectExpr(
        *_GROUP_COLUMNS,
        "total",
        f"sum(total) {lang_window} AS language_total",
        f"sum(firsts) {lang_window} AS vocabulary",
        f"count(*) {lang_window} AS sources",
    )


def _smoothed_probability(occurrences: str, total: str, smoothing: int) -> Column:
    """Compute the scaled, smoothed probability in decimals, as the product overflows 64 bits at 10^10 occurrences."""
    numerator = (
        f"{PROBABILITY_SCALE} * CAST({occurrences} + {smoothing} AS decimal(19, 0))"
    )
    return expr(f"1 + {numerator} div greatest({total} + {smoothing} * vocabulary, 1)")


def _compute_pairwise_distances(
    probs: DataFrame, tile_sources: int, tile_terms: int
) -> DataFrame:
    """Return L1 distances between sources as ``(lang, source, item, value)``.

    A row of ``probs`` with a null term holds the source's probability for unseen terms.

    The source-term matrix is processed in dense tiles to avoid generating a row per term and source pair. Each
    distance starts from a baseline that treats every term as unseen in both sources, and each tile adds the
    correction for its own terms.
    """
    source_blocks = f"ceil(sources / {tile_sources})"
    term_blocks = f"greatest(ceil(vocabulary / {tile_terms}), 1)"
    term_block_ids = f"if(term IS NULL, sequence(0L, {term_blocks} - 1), array(pmod(xxhash64(term), {term_blocks})))"
    tiled = (
        probs.selectExpr(
            "*",
            f"pmod(xxhash64(source), {source_blocks}) AS own",
            f"explode({term_block_ids}) AS terms",
        )
        .selectExpr("*", f"explode(sequence(0L, {source_blocks} - 1)) AS other")
        .selectExpr("*", "least(own, other) AS low", "greatest(own, other) AS high")
        .select(
            *_GROUP_COLUMNS,
            "term",
            "share",
            "vocabulary",
            "own",
            "terms",
            "low",
            "high",
        )
    )
    schema = "lang string, source string, item string, value bigint"
    partial_distances = tiled.groupBy("lang", "terms", "low", "high").applyInArrow(
        _compute_tile_distances, schema
    )
    return partial_distances.groupBy(*_GROUP_COLUMNS, "item").agg(
        F.sum("value").alias("value")
    )


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    [metadata] = tile.slice(0, 1).to_pylist()
    source_rows = tile.filter(pc.field("term").is_null())
    term_rows = tile.filter(pc.field("term").is_valid())
    sources = source_rows["source"].combine_chunks()
    unseen_probs = source_rows["share"].to_numpy()
    block_ids = source_rows["own"].to_numpy()
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    probs = np.repeat(unseen_probs[:, None], len(terms.dictionary), axis=1)
    probs[
        pc.index_in(term_rows["source"], sources).to_numpy(), terms.indices.to_numpy()
    ] = term_rows["share"].to_numpy()

    pair_mask = (
        ~np.eye(len(sources), dtype=bool)
        if metadata["low"] == metadata["high"]
        else block_ids[:, None] != block_ids
    )
    baseline_weight = (metadata["vocabulary"] if metadata["terms"] == 0 else 0) - len(
        terms.dictionary
    )
    distances = baseline_weight * np.abs(unseen_probs[:, None] - unseen_probs)
    for i, row_mask in enumerate(pair_mask):
        distances[i, row_mask] += np.abs(probs[row_mask] - probs[i]).sum(axis=1)
    source_indices, item_indices = np.nonzero(pair_mask)
    pairs = source_rows.select(_GROUP_COLUMNS).take(source_indices)
    return pairs.append_column("item", sources.take(item_indices)).append_column(
        "value", pa.array(distances[pair_mask])
    )


def _rank_values(df: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(_GROUP_COLUMNS).orderBy(desc("value"), "item")
    )
    return df.select(
        *_GROUP_COLUMNS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
