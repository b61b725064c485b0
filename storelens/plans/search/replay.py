"""Approximate TF-IDF cosine matching of logged requests to chunks, for inputs too large to compare all pairs.

Each token's postings are sorted by weight and split into tiers of doubling size. A request divides a postings budget
among its tokens by weight, and reads as many tiers per token as that allocation allows (Anh and Moffat, 2006). The
chunks with the highest partial scores are then rescored exactly. The cost per request is therefore proportional to the
budget plus the request length, regardless of the number of chunks.

The budget is tuned against an exact search of a fixed-size sample of requests: it increases until enough of the sampled
requests score close enough to their true best match.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    ln,
    md5,
    row_number,
    sort_array,
    transform,
    unhex,
    xxhash64,
)

from storelens.functions.expressions import evaluate_once
from storelens.functions.text import fold_case, tokens
from storelens.operators.frames import run_concurrently, materialize
from storelens.operators.joins import balanced_join
from storelens.operators.matching import token_cosine, top_k_matches
from storelens.plans.search.feed import get_live_chunks
from storelens.sources.tables import Source, read_table

log = logging.getLogger(__name__)

# A request passes if it scores at least QUALITY times its exact best score. WELL_SERVED is the required pass rate on a
# sample of AUDITED requests.
QUALITY, WELL_SERVED, AUDITED = 0.9, 0.97, 400

_FIRST_BUDGET, _POSTINGS_PER_CANDIDATE = 128, 8
_COSINE_SCORE_EXPR = "aggregate(held, 0D, (sum, term) -> sum + term.weight * coalesce(try_element_at(weights, term.token), 0D))"


def find_best_chunks(
    requests: DataFrame,
    chunks: DataFrame,
    quality: float = QUALITY,
    share: float = WELL_SERVED,
    audited: int = AUDITED,
) -> DataFrame:
    """Match ``(trace_id, request_text)`` to ``(chunk_id, chunk_to_embed)``, with each pair's exact cosine similarity.

    A token's weight is its count times ``ln(N / d)``, where ``d`` of the ``N`` chunks contain it. A request that shares
    no token of nonzero weight with any chunk gets a null match. Texts on both sides are deduplicated before matching.
    """
    keyed_requests = requests.select(
        "trace_id",
        "request_text",
        unhex(md5(fold_case("request_text"))).alias("request"),
    )
    unique_chunks = chunks.groupBy("chunk_to_embed").agg(
        F.min("chunk_id").alias("chunk_id"), count("*").alias("copies")
    )
    spark = requests.sparkSession
    unique_requests = keyed_requests.drop("trace_id").dropDuplicates(["request"])
    bags = _with_bag_of_words(unique_chunks, "chunk_to_embed"), _with_bag_of_words(
        unique_requests, "request_text"
    )
    chunk_bags, request_bags = run_concurrently(
        spark, [partial(materialize, df) for df in bags]
    )
    idf = materialize(_compute_idf(chunk_bags))
    vectors = _compute_normalized_tfidf(
        chunk_bags, "chunk_id", idf
    ), _compute_normalized_tfidf(request_bags, "request", idf)
    chunk_vectors, request_vectors = run_concurrently(
        spark, [partial(materialize, df) for df in vectors]
    )
    postings = materialize(_build_tiered_postings(chunk_vectors))
    traces = materialize(keyed_requests.select("trace_id", "request").distinct())

    sample_counts = (
        traces.orderBy(xxhash64("trace_id")).limit(audited).groupBy("request").count()
    )
    sample = materialize(request_vectors.join(broadcast(sample_counts), "request"))
    exact_matches = top_k_matches(
        *(df.withColumnRenamed("terms", "features") for df in (sample, chunk_vectors)),
        token_cosine,
        k=1,
    )
    threshold = (quality * col("score") - 1e-9).alias("bar")
    thresholds = materialize(
        exact_matches.join(sample, "request").select("request", "count", threshold)
    )
    budget = _FIRST_BUDGET
    while (
        pass_rate := _compute_quality_pass_rate(
            thresholds,
            _search_postings(sample.drop("count"), postings, chunk_vectors, budget),
        )
    ) < share:
        budget *= 4
    log.info(
        "With %d postings per request, %.1f%% of the audited requests are served well",
        budget,
        100 * pass_rate,
    )
    matches = materialize(
        _search_postings(request_vectors, postings, chunk_vectors, budget)
    )
    return balanced_join(traces, matches, ["request"], "left").drop("request")


def replay_logged_questions(
    spark: SparkSession,
    source: Source,
    quality: float = QUALITY,
    share: float = WELL_SERVED,
    audited: int = AUDITED,
) -> DataFrame:
    """Match each logged request to its approximate best live chunk. Low scores indicate gaps in document coverage."""
    chunks = get_live_chunks(
        read_table(spark, source, "chunk_changes"), "chunk_to_embed"
    )
    return find_best_chunks(
        read_table(spark, source, "agent_traces"), chunks, quality, share, audited
    )


def _with_bag_of_words(df: DataFrame, text: str) -> DataFrame:
    """Replace the ``text`` column with ``bag``: its distinct tokens, as 64-bit hashes, and their counts."""
    run_ends = "array_compact(transform(sorted, (token, i) -> if(token <=> get(sorted, i + 1), NULL, i)))"
    token_counts = "transform(ends, (last, i) -> struct(sorted[last] AS token, last - coalesce(get(ends, i - 1), -1) AS count))"
    return (
        df.withColumn(
            "sorted", sort_array(transform(tokens(text), lambda token: xxhash64(token)))
        )
        .withColumn("ends", expr(run_ends))
        .withColumn("bag", expr(token_counts))
        .drop(text, "sorted", "ends")
    )


def _compute_idf(chunk_bags: DataFrame) -> DataFrame:
    num_chunks = chunk_bags.agg(F.sum("copies")).scalar()
    return (
        chunk_bags.select("copies", explode("bag.token").alias("token"))
        .groupBy("token")
        .agg(F.sum("copies").alias("holders"))
        .select("token", ln(num_chunks / col("holders")).alias("rarity"))
        .filter("rarity > 0")
    )


def _compute_normalized_tfidf(
    bags: DataFrame, key: str, rarity: DataFrame
) -> DataFrame:
    """Return each text's L2-normalized TF-IDF vector as ``terms``, an array of ``(token, weight)``."""
    return (
        balanced_join(bags.select(key, inline("bag")), rarity, ["token"])
        .groupBy(key)
        .agg(
            expr(
                "sort_array(collect_list(struct(token, count * rarity AS weight))) AS terms"
            )
        )
        .withColumn(
            "length",
            evaluate_once(
                expr("sqrt(aggregate(terms.weight, 0D, (sum, w) -> sum + w * w))")
            ),
        )
        .selectExpr(
            key,
            "transform(terms, t -> struct(t.token AS token, t.weight / length AS weight)) AS terms",
        )
    )


def _build_tiered_postings(chunk_vectors: DataFrame) -> DataFrame:
    """Build ``(token, tier, chunk_id, weight)`` postings. Sorts only counts per narrow weight band to avoid skew."""
    postings = chunk_vectors.selectExpr("chunk_id", "inline(terms)").withColumn(
        "band", expr("floor(-16 * log2(weight))")
    )
    bands = (
        postings.groupBy("token", "band")
        .agg(count("*").alias("size"), F.min(xxhash64("chunk_id")).alias("first"))
        .selectExpr(
            "*", "sum(size) OVER (PARTITION BY token ORDER BY band) - size AS ahead"
        )
    )
    approx_rank = (
        "ahead + if(xxhash64(chunk_id) = first, 0, pmod(xxhash64(chunk_id), size))"
    )
    banded = balanced_join(postings, bands, ["token", "band"])
    return banded.selectExpr(
        "token", f"int(log2({approx_rank} + 1)) AS tier", "chunk_id", "weight"
    )


def _gathered(asked: DataFrame, postings: DataFrame, budget: int) -> DataFrame:
    """Return ``(request, chunk_id, gathered)``: partial cosine scores from the postings within the request's budget."""
    max_tier = f"int(log2(2 + {budget} * weight * weight))"
    probes = asked.selectExpr("request", "inline(terms)").selectExpr(
        "request",
        "token",
        "weight AS asked",
        f"explode(sequence(0, {max_tier})) AS tier",
    )
    # Tier size is bounded by the budget, so the request side is the one to split for skew.
    matches = balanced_join(
        probes, postings.filter(f"tier <= log2(2 + {budget})"), ["token", "tier"]
    )
    return matches.groupBy("request", "chunk_id").agg(
        expr("round(sum(asked * weight), 9) AS gathered")
    )


def _search_postings(
    asked: DataFrame, postings: DataFrame, chunk_vectors: DataFrame, budget: int
) -> DataFrame:
    """Rescore each request's top candidates by partial score and return the best as ``(request, chunk_id, score)``."""
    score_window = Window.partitionBy("request").orderBy(desc("gathered"), "chunk_id")
    ranked = _gathered(asked, postings, budget).withColumn(
        "place", row_number().over(score_window)
    )
    candidates = materialize(
        ranked.filter(col("place") <= budget // _POSTINGS_PER_CANDIDATE)
    )
    return (
        balanced_join(
            candidates, chunk_vectors.withColumnRenamed("terms", "held"), ["chunk_id"]
        )
        .join(
            asked.selectExpr("request", "map_from_entries(terms) AS weights"), "request"
        )
        .groupBy("request")
        .agg(expr(f"min(struct(-{_COSINE_SCORE_EXPR} AS loss, chunk_id)) AS best"))
        .selectExpr("request", "best.chunk_id", "-best.loss AS score")
    )


def _compute_quality_pass_rate(thresholds: DataFrame, matches: DataFrame) -> float:
    pass_rate = thresholds.join(matches, "request", "left").selectExpr(
        "coalesce(sum(if(score >= bar, count, 0)) / sum(count), 1)"
    )
    return pass_rate.first()[0]
