"""Licence scanning: match passages against templates using the Dice coefficient of their word bigrams.

A passage is any contiguous span of words, so this finds both a notice within a sentence and a licence within a source
file. Case, punctuation, comment markers and line wrapping are ignored. Bigrams are compared as multisets, so a
passage's size equals its length and each text is read once: only the positions of hits (matching bigrams) are shuffled.

Most passages are pruned before scoring. One that does not start and end with a hit scores higher when trimmed. To reach
p percent against a template of b bigrams, it needs ``b * p / (200 - p)`` hits within ``b * (200 - p) / p`` positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    expr,
    flatten,
    inline,
    lit,
    lower,
    max_by,
    posexplode,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from storelens.functions.expressions import bind
from storelens.llm.columns import ngram_hashes, alphanumeric_tokens
from storelens.llm.license_texts import (
    RIGHTS_RESERVED,
    LICENSE_CATEGORIES,
    LicenseTemplate,
    build_default_templates,
)
from storelens.operators.frames import materialize, create_local_df

DICE_THRESHOLD_PERCENT = 80
# A rights-reserved notice followed by a licence within this many words is treated as that licence's copyright line.
COPYRIGHT_WORDS = 50

_MAX_BROADCAST_BIGRAMS = 1_000_000
_TEMPLATE_COLUMNS = ["template", "license", "terms", "theirs", "in_name"]


def match_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    percent: int = DICE_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return ``(doc_id, first_word, words, license, terms, dice)`` for passages that score at least ``percent``.

    For each template, pick the best end for each start position, then the best start for each end; ties prefer the
    shorter passage. An overlapping passage is kept only if it ranks first over most of its length. Passages rank by
    matched minus unmatched bigrams, with ties broken by higher coefficient, stricter terms, then last licence by name.

    Null texts, and texts or templates with fewer than two words, never match. Texts are never truncated.
    Duplicate rows count once, and empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("The coefficient has to be above 0 and at most 100 percent")
    postings = materialize(
        _build_template_postings(
            documents.sparkSession,
            build_default_templates() if templates is None else templates,
        )
    )
    start_desc_window = Window.partitionBy("document").orderBy(desc("best.first"))
    next_grant_start = F.min(
        when(col("best.terms") != RIGHTS_RESERVED, col("best.first"))
    ).over(start_desc_window)
    return (
        _score_passages(_find_candidates(documents, postings, percent), percent)
        .selectExpr(
            "document", "match", "explode(sequence(match.first, match.last)) AS at"
        )
        .groupBy("document", "at")
        .agg(F.max("match").alias("best"))
        .groupBy("document", "best")
        .count()
        .filter("2 * count > best.last - best.first + 1")
        .select("document.doc_id", "best.*", next_grant_start.alias("next_grant"))
        .filter(
            f"(terms = '{RIGHTS_RESERVED}' AND next_grant - last <= {COPYRIGHT_WORDS}) IS NOT TRUE"
        )
        .selectExpr(
            "doc_id",
            "first AS first_word",
            "last - first + 2 AS words",
            "license",
            "terms",
            "dice",
        )
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    percent: int = DICE_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return all ``licenses`` per ``doc_id``, plus the ``license``, ``terms`` and ``dice`` of the strictest match.

    Unmatched documents get an empty list and nulls in the other columns. Rows with the same id are aggregated, and
    rows with a null id are dropped. Long texts, ties and empty input are handled as in ``match_licenses``.
    """
    matches_by_doc = (
        match_licenses(documents, templates, percent)
        .groupBy("doc_id")
        .agg(
            F.max(struct(_strictness_rank(), "dice", "license", "terms")).alias(
                "strictest"
            ),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )
    scan_results = (
        documents.select("doc_id")
        .dropna()
        .distinct()
        .join(matches_by_doc, "doc_id", "left")
    )
    return scan_results.selectExpr(
        "doc_id",
        "strictest.license",
        "strictest.terms",
        "strictest.dice",
        "coalesce(licenses, array()) AS licenses",
    )


def _strictness_rank() -> Column:
    return array_position(lit(list(LICENSE_CATEGORIES)), col("terms")).alias(
        "strictness"
    )


def _normalize_words(text_col: str) -> Column:
    return alphanumeric_tokens(replace(lower(text_col), lit("licenc"), lit("licens")))


def _bigram_hashes(text_col: str) -> Column:
    return bind(_normalize_words(text_col), lambda words: ngram_hashes(words, 2))


def _min_hits_expr(percent: int) -> str:
    return f"int(ceil(theirs * {percent} / {200 - percent}))"


def _build_template_postings(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return each template bigram's count (``times``), length (``letters``) and presence in the name (``naming``)."""
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    return (
        create_local_df(
            spark,
            rows,
            "template int, license string, terms string, text string, name string",
        )
        .coalesce(1)
        .withColumns(
            {
                "words": _normalize_words("text"),
                "names": array_distinct(_bigram_hashes("name")),
            }
        )
        .select("*", posexplode(_bigram_hashes("text")).alias("at", "bigram"))
        .selectExpr("*", "size(words) - 1 AS theirs", "size(names) AS in_name")
        .withColumn("naming", expr("array_contains(names, bigram)"))
        .groupBy(
            *_TEMPLATE_COLUMNS,
            "bigram",
            "naming",
            expr("length(words[at] || words[at + 1]) AS letters"),
        )
        .agg(expr("int(count(*)) AS times"))
    )


def _find_candidates(
    documents: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Return the sorted ``hits`` of each (document, template) pair that has enough hits to match.

    Prefix filtering: a match can miss only so many template bigrams, so it has one of the longest, which are rare in prose.
    """
    preceding_count = (
        "sum(times) OVER (PARTITION BY template ORDER BY letters DESC, bigram) - times"
    )
    vocabulary = materialize(
        postings.selectExpr(
            "bigram",
            f"{preceding_count} <= theirs - {_min_hits_expr(percent)} AS telling",
        )
        .groupBy("bigram")
        .agg(bool_or("telling").alias("telling"))
    )
    if postings.count() <= _MAX_BROADCAST_BIGRAMS:
        postings = broadcast(postings)
        vocabulary = broadcast(vocabulary)
    # Cap each bigram at its count in the template: a hit counts only in passages that start after counts_after.
    hits_expr = """transform(places, (at, i) -> struct(
        at AS at, coalesce(get(places, i - times), -1) AS counts_after,
        if(naming, coalesce(get(places, i - 1), -1), at) AS names_after))"""
    document_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias(
        "document"
    )
    return (
        documents.select(document_key, "text")
        .select("document", posexplode(_bigram_hashes("text")).alias("at", "bigram"))
        .join(vocabulary, "bigram")
        .groupBy("document")
        .agg(
            collect_set(struct("at", "bigram")).alias("hits"),
            bool_or("telling").alias("telling"),
        )
        .filter("telling")
        .select("document", inline("hits"))
        .groupBy("document", "bigram")
        .agg(sort_array(collect_list("at")).alias("places"))
        .join(postings, "bigram")
        .groupBy("document", *_TEMPLATE_COLUMNS)
        .agg(
            expr("sum(least(size(places), times)) AS most"),
            count_if("naming").alias("named"),
            expr(f"collect_list({hits_expr}) AS hits"),
        )
        .filter(f"most >= {_min_hits_expr(percent)} AND named = in_name")
        .select(
            "document", *_TEMPLATE_COLUMNS, sort_array(flatten("hits")).alias("hits")
        )
    )


def _score_passages(candidates: DataFrame, percent: int) -> DataFrame:
    """Return each document's ``match`` structs, which sort by score and hold the ``first`` and ``last`` bigram positions."""
    max_span = f"int(theirs * {200 - percent} div {percent})"
    overlap, name_overlap = (
        f"(run.{field} + int(hit.{field}_after < start.at))"
        for field in ("counts", "names")
    )
    dice = f"if({name_overlap} = in_name, 2D * {overlap} / (hit.at - start.at + 1 + theirs), 0D)"
    best_from_start = f"""aggregate(
        slice(hits, i + 1, {max_span}),
        struct(0 AS counts, 0 AS names, struct(0D AS dice, start.at AS first, start.at AS last, 0 AS common) AS best),
        (run, hit) -> struct({overlap}, {name_overlap}, if({dice} > run.best.dice,
            struct({dice} AS dice, start.at AS first, hit.at AS last, {overlap} AS common), run.best))).best"""
    has_min_hits = (
        f"get(hits, i + {_min_hits_expr(percent)} - 1).at - start.at < {max_span}"
    )
    best_passages = f"array_compact(transform(hits, (start, i) -> if({has_min_hits}, {best_from_start}, NULL)))"
    total_bigrams = "(last - first + 1L + theirs)"
    score = expr(f"4 * common - {total_bigrams} AS merit")
    match = struct(
        score, "dice", _strictness_rank(), "license", "terms", "first", "last"
    )
    return (
        candidates.selectExpr(
            "document", *_TEMPLATE_COLUMNS, f"inline({best_passages})"
        )
        .filter(f"200L * common >= {percent} * {total_bigrams}")
        .groupBy("document", "template", "last")
        .agg(max_by(match, struct("dice", "first")).alias("match"))
    )
