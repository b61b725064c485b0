"""Template-based line deduplication: remove boilerplate even when a name, date or number differs in every copy.

Lines are parsed like log messages, using a fixed-depth tree (He et al., "Drain", 2017): the first level is the token
count and the next levels are the leading tokens, with any token containing a digit, email or URL masked as a wildcard.
Drain merges the lines of a leaf sequentially; this version uses voting so the result is order-independent. A token's
support is the number of lines in the leaf that have it at that position, and a line's core is its highest-support
tokens. Lines whose core has majority support merge into one template, with wildcards where they differ. In other lines,
tokens with less than half the core's support become wildcards, so a leaf can also hold less frequent templates.

Each line is tokenized once into a narrow row. Only lines in leaves large enough to recur get a second pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    element_at,
    flatten,
    forall,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from storelens.functions.expressions import bind, evaluate_once
from storelens.llm.columns import index_range, whitespace_tokens
from storelens.llm.scratch import Scratch
from storelens.operators.frames import materialize
from storelens.operators.joins import balanced_join

WILDCARD = "<*>"
_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"


@dataclass(frozen=True)
class BoilerplateConfig:
    """Settings for line parsing and boilerplate detection.

    ``leading_tokens`` is the tree depth below the token count, and ``core_percent`` of a line's tokens form its core.
    A template is recurring if it appears in at least ``fewest_documents`` documents. It is boilerplate in any document
    whose fraction of non-recurring characters is at least ``least_own_share``, regardless of other documents. A document
    below that threshold keeps templates whose documents also average below it: these are the body of a heavily
    duplicated text, of which document deduplication should keep one copy. A threshold of zero disables this exemption.
    """

    leading_tokens: int = 2
    core_percent: int = 70
    fewest_documents: int = 10
    least_own_share: float = 0.2


def find_boilerplate(
    documents: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return boilerplate occurrences as ``(document, template, line_numbers)``, with zero-based line numbers.

    ``document`` is a struct of ``doc_id`` and a hash of ``text``, so duplicate rows count once, while different texts
    count separately even if their ids are equal or null. Blank lines are never boilerplate. On ties, a line whose
    core is supported by exactly half of its leaf gets its own template, and a token with exactly half the core's
    support is not masked.
    """
    texts = documents.select(_document_key().alias("document"), "text")
    with Scratch(documents.sparkSession) as scratch:
        lines = scratch.store(_get_lines_in_large_leaves(scratch, texts, config))
        templates = scratch.store(
            _extract_templates(
                scratch.store(_compute_token_votes(scratch, lines, config))
            )
        )
        occurrences = scratch.store(
            balanced_join(
                lines.select("document", "number", "share", "shape"),
                templates,
                ["shape"],
            )
            .groupBy("document", "template")
            .agg(
                sort_array(collect_list("number")).alias("line_numbers"),
                F.sum("share").alias("share"),
            )
        )
        recurring = (
            occurrences.groupBy("template")
            .count()
            .filter(col("count") >= config.fewest_documents)
        )
        unique_ratio = 1 - F.sum("share").over(Window.partitionBy("document"))
        candidates = scratch.store(
            balanced_join(occurrences, recurring, ["template"]).withColumn(
                "own_share", unique_ratio
            )
        )
        avg_unique_ratios = scratch.store(
            candidates.groupBy("template").agg(avg("own_share").alias("usual_share"))
        )
        boilerplate = balanced_join(candidates, avg_unique_ratios, ["template"]).filter(
            F.round(greatest("own_share", "usual_share"), 9) >= config.least_own_share
        )
        return materialize(boilerplate.select("document", "template", "line_numbers"))


def drop_boilerplate(
    documents: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return all rows with boilerplate lines removed from ``text`` and counted in ``n_dropped_lines``.

    An existing ``n_dropped_lines`` column is replaced. Null text stays null, and all-boilerplate text becomes empty.
    Texts and lines are never truncated, and empty input returns no rows.
    """
    boilerplate = find_boilerplate(documents, config)
    documents = documents.drop("n_dropped_lines")
    lines_to_drop = boilerplate.groupBy("document").agg(
        flatten(collect_list("line_numbers")).alias("numbers")
    )
    joined = documents.select(
        struct("*").alias("row"), _document_key().alias("document")
    ).join(lines_to_drop, "document", "left")

    def concat_remaining_lines(lines: Column) -> Column:
        return concat_ws(
            "\n",
            transform(
                array_except(index_range(size(lines)), "numbers"), lambda i: lines[i]
            ),
        )

    cleaned_text = when(col("numbers").isNull(), col("row.text")).otherwise(
        bind(split("row.text", "\n"), concat_remaining_lines)
    )
    n_dropped = coalesce(array_size("numbers"), lit(0)).cast("long")
    return joined.select(
        inline(
            array(
                col("row")
                .withField("text", cleaned_text)
                .withField("n_dropped_lines", n_dropped)
            )
        )
    )


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _mask_variable_tokens(tokens: Column) -> Column:
    return transform(
        tokens,
        lambda token: when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(
            token
        ),
    )


def _get_lines_in_large_leaves(
    scratch: Scratch, texts: DataFrame, config: BoilerplateConfig
) -> DataFrame:
    """Return each line's position, ``leaf``, ``leaf_size``, ``share`` of the text, masked ``tokens`` and their hash."""
    leaf_key = xxhash64(
        size("tokens"),
        _mask_variable_tokens(F.slice("tokens", 1, config.leading_tokens)),
    )
    leaf_assignments = scratch.store(
        texts.select(
            "document", posexplode(split("text", "\n")).alias("number", "line")
        )
        .select(
            "document",
            "number",
            evaluate_once(whitespace_tokens("line")).alias("tokens"),
        )
        .filter(size("tokens") > 0)
        .select("document", "number", leaf_key.alias("leaf"))
    )
    large_leaves = scratch.store(
        leaf_assignments.groupBy("leaf")
        .count()
        .filter(col("count") >= config.fewest_documents)
    )
    candidate_positions = (
        balanced_join(leaf_assignments, large_leaves, ["leaf"])
        .groupBy("document")
        .agg(
            collect_set(
                struct("number", "leaf", col("count").alias("leaf_size"))
            ).alias("places")
        )
    )

    def get_candidate_lines(lines: Column) -> Column:
        def add_line_fields(position: Column) -> Column:
            line = lines[position["number"]]
            return position.withField(
                "share", (length(line) + 1) / col("size")
            ).withField("line", line)

        return transform("places", add_line_fields)

    # Leave a line unmasked if all its tokens are variable (e.g. a row of numbers): it has no constant text to match on.
    tokens = bind(
        whitespace_tokens("line"),
        lambda words: when(
            forall(words, lambda word: word.rlike(_VARIABLE_TOKEN_PATTERN)), words
        ).otherwise(_mask_variable_tokens(words)),
    )
    return (
        texts.join(candidate_positions, "document")
        .withColumn("size", length("text") + 1)
        .select("document", inline(bind(split("text", "\n"), get_candidate_lines)))
        .distinct()
        .select(
            "document",
            "number",
            "leaf",
            "leaf_size",
            "share",
            evaluate_once(tokens).alias("tokens"),
        )
        .withColumn("shape", xxhash64("tokens"))
    )


def _compute_token_votes(
    scratch: Scratch, lines: DataFrame, config: BoilerplateConfig
) -> DataFrame:
    """Return the ordered token ``votes`` and the ``core`` support for each distinct masked line (``shape``)."""
    shape_counts = scratch.store(
        lines.groupBy("leaf", "leaf_size", "shape", "tokens").count()
    )
    votes = shape_counts.select("*", posexplode("tokens").alias("at", "token")).drop(
        "tokens"
    )
    votes = votes.withColumn("choice", xxhash64("leaf", "at", "token"))
    token_support = votes.groupBy("choice").agg(F.sum("count").alias("support"))
    core_size = ceil(size("votes") * config.core_percent / 100).cast("int")
    return (
        balanced_join(votes, token_support, ["choice"])
        .groupBy("leaf", "leaf_size", "shape")
        .agg(sort_array(collect_list(struct("at", "token", "support"))).alias("votes"))
        .withColumn(
            "core", element_at(sort_array("votes.support", asc=False), core_size)
        )
    )


def _extract_templates(shape_votes: DataFrame) -> DataFrame:
    """Derive the ``(shape, template)`` mapping from the token votes."""
    majority = shape_votes.filter("2 * core > leaf_size")
    minority = shape_votes.filter("2 * core <= leaf_size")
    leaf_templates = (
        majority.select("leaf", inline("votes"))
        .groupBy("leaf", "at")
        .agg(
            when(F.min("token") == F.max("token"), F.min("token"))
            .otherwise(WILDCARD)
            .alias("token")
        )
        .groupBy("leaf")
        .agg(
            concat_ws(
                " ", sort_array(collect_list(struct("at", "token")))["token"]
            ).alias("template")
        )
    )
    masked_tokens = transform(
        "votes",
        lambda vote: when(2 * vote["support"] < col("core"), WILDCARD).otherwise(
            vote["token"]
        ),
    )
    majority_templates = balanced_join(
        majority.select("leaf", "shape"), leaf_templates, ["leaf"]
    ).drop("leaf")
    return majority_templates.unionByName(
        minority.select("shape", concat_ws(" ", masked_tokens).alias("template"))
    )
