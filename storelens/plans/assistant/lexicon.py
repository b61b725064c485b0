"""Build the lexicon of supported phrases and match it against data questions.

The lexicon contains the semantic model's terms, grammar keywords and dimension values read from the tables. It is
joined to the n-grams of each question, so neither side has to be small.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    collect_list,
    explode,
    expr,
    lit,
    lower,
    md5,
    regexp_extract_all,
    sort_array,
    struct,
)

from storelens.functions.expressions import evaluate_once
from storelens.functions.text import fold_case, tokens
from storelens.operators.frames import materialize, create_local_df, union_all
from storelens.operators.joins import balanced_join
from storelens.plans.assistant.intents import ASKABLE, CONDITIONS
from storelens.plans.retail.model import (
    DIMENSIONS,
    IN_STORE,
    ONLINE,
    STORE_FORMATS,
    resolve_term,
)
from storelens.plans.retail.synthetic import TIER_WEIGHTS
from storelens.plans.retail.vocabulary import CATEGORIES
from storelens.sources.tables import Source, read_table

# Dimensions whose stored values can be referenced in a question.
_CATEGORICAL_DIMENSIONS = """category subcategory brand product_name channel payment_method loyalty_tier skin_type customer_state
    customer_city store_type store_state store_city store_name""".split()

# When a value has several spellings, prefer the documented one, then the most frequent.
_DOCUMENTED_VALUES = {
    "category": [category.name for category in CATEGORIES],
    "channel": [ONLINE, IN_STORE],
    "loyalty_tier": list(TIER_WEIGHTS),
    "store_type": list(STORE_FORMATS),
}

_MONTHS = "january february march april may june july august september october november december".split()
_RELATIVE_PERIOD_OFFSETS = {"this": "0", "last": "-1"}

_GRAMMAR = {
    "highest": "top, highest, most, best, largest, biggest, greatest",
    "best selling": "best selling, top selling, bestselling",
    "lowest": "bottom, lowest, least, worst, fewest, smallest",
    "rank": "rank, ranked, ranking",
    "first": "first",
    "rows": "rows",
    "which": "which, what, who",
    "count": "how many, number of, count of",
    "share": "percentage, percent, share, proportion",
    "mean": "average, mean, avg",
    "sum": "total, sum",
    "by": "by, per, each, every",
    "from": "from",
    "between": "between",
    "to": "to, through",
    "dash": "-, –, —",
    "or": "or",
    "versus": "vs, versus, against, compared to, compared with",
    "recent": "last, past, over, over the last, over the past",
    "week": "week",
    "weeks": "weeks",
    "need": "need, needs",
    "selling": "sell, sells, sold, make, makes, made, generate, generates, generated, earn, earns, earned, place",
    # "may" is ambiguous here: it could be the verb or the month.
    "unknown": "may we",
    "follow": "same, same but, instead, what about, how about",
    "restart": "new question, another question, start over",
    "filler": """a, across, all, an, and, are, at, be, break down, breakdown, but only, come, comes, compare, compared,
        contribute, did, differ, do, does, during, for, give, good morning, group, grouped, has, have, hello, hi, how,
        in, is, it, items, just, list, me, move, much, now, of, on, only, our, overall, placed, please, s, show, split,
        tell, thanks, that, the, there, trend, us, was, we, were, where, whose, with, came, had, can you show,
        can you tell, could you show, could you tell""",
}

# Comparison phrases, keyed by kind and then by SQL operator.
_OPERATOR_PHRASES = {
    "compare": {
        "=": "=, ==, equals, equal to",
        "!=": "!=, <>, ≠, not equal to",
        "<": "<, below, less than, lower than, under",
        "<=": "<=, ≤, at most, no more than",
        ">": ">, above, more than, greater than, higher than",
        ">=": ">=, ≥, at least, no less than",
    },
    "bound": {"<": "before", "<=": "until, up to", ">": "after", ">=": "since"},
    "except": {
        "!=": "except, excluding, exclude, without, not, non, other than, apart from, all but, but not"
    },
}

# A token is an ISO date, a decimal, a word, or a symbol that could change the meaning. Sentence punctuation is
# skipped, as is a hyphen within a word unless it is followed by a month name.
_MONTH_NAME_PATTERN = "|".join(f"{month[:3]}(?:{month[3:]})?" for month in _MONTHS)
_TOKEN_PATTERN = (
    r"(?:19|20)\d\d-\d\d-\d\d(?!\d)|(?:\d{1,9}|(?<![\w.]))\.\d+|[\p{L}\p{N}]+|[<>!=]=|<>|!(?=[\p{L}\p{N}])"
    rf"""|(?<=\w)\.\.+(?=\w)|(?<!\p{{L}})-|-(?!\p{{L}})|-(?=(?i:{_MONTH_NAME_PATTERN})\b)|[^-\s\p{{Z}}.,;:?!'"()‘’“”]"""
)


def with_mentions(
    spark: SparkSession, source: Source, questions: DataFrame
) -> DataFrame:
    """Add a ``mentions`` array of ``(kind, phrase, meanings)`` structs to rows with distinct ``query_text``.

    The longest match takes precedence, so "in-store" does not match "store". Tokens outside the lexicon are tagged as
    'number', 'decimal', 'date' or 'unknown'; there is no spelling correction.
    """
    lexicon = materialize(_build_lexicon(spark, source))
    max_ngram_size = lexicon.selectExpr("max(size(split(phrase, ' ')))").first()[0]
    query_tokens = regexp_extract_all(
        expr("coalesce(query_text, '')"), lit(_TOKEN_PATTERN), 0
    )
    tokenized = questions.select(
        "*",
        md5("query_text").alias("text_key"),
        evaluate_once(query_tokens).alias("words"),
    )
    ngrams = (
        tokenized.selectExpr(
            "text_key", "query_text <> upper(query_text) AS cased", "words"
        )
        .selectExpr("*", "posexplode(words) AS (at, word)")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({max_ngram_size}, size(words) - at))) AS length",
        )
        .selectExpr(
            "* EXCEPT (words, word)",
            "array_join(slice(words, at + 1, length), ' ') AS written",
        )
        .withColumn("phrase", lower("written"))
    )
    # Model phrases take precedence over dimension values, except for codes written in uppercase, such as the state OR.
    is_code = (
        "cased AND written = upper(written) AND array_contains(meanings.value, written)"
    )
    match_sql = f"struct(at, -length AS shortness, if(kind = 'value', if({is_code}, 0, 2), 1), kind, phrase, meanings)"
    matches = (
        balanced_join(ngrams, lexicon, ["phrase"])
        .groupBy("text_key")
        .agg(expr(f"collect_list({match_sql}) AS found"))
    )
    return tokenized.join(matches, "text_key", "left").select(
        *questions.columns, _leftmost_longest_matches().alias("mentions")
    )


def _leftmost_longest_matches() -> Column:
    kind_sql = """CASE WHEN word RLIKE '^[0-9]{1,9}$' THEN 'number' WHEN word RLIKE '^[0-9]*[.]' THEN 'decimal'
                   WHEN word RLIKE '^[0-9]+-' THEN 'date' ELSE 'unknown' END"""
    fallback_matches_sql = f"""transform(words, (word, at) -> struct(
        at, -1 AS shortness, 3, {kind_sql} AS kind, lower(word) AS phrase,
        CAST(array() AS array<struct<name: string, value: string>>) AS meanings))"""
    return expr(
        f"""transform(array(sort_array(concat(coalesce(found, array()), {fallback_matches_sql}))), ordered -> transform(
            aggregate(ordered, slice(ordered, 1, 1), (taken, next) -> if(
                next.at < element_at(taken, -1).at - element_at(taken, -1).shortness,
                taken, array_append(taken, next))),
            mention -> struct(mention.kind AS kind, mention.phrase AS phrase, mention.meanings AS meanings)))[0]"""
    )


def _build_lexicon(spark: SparkSession, source: Source) -> DataFrame:
    """Build ``(phrase, kind, meanings)`` rows. Each meaning holds a term's ``name`` and its stored ``value``, if any."""
    documented_rows = [
        (name, value, 2**62)
        for name, values in _DOCUMENTED_VALUES.items()
        for value in values
    ]
    value_counts = [
        create_local_df(
            spark, documented_rows, "name string, value string, count bigint"
        )
    ]
    dimensions = [resolve_term(DIMENSIONS, name) for name in _CATEGORICAL_DIMENSIONS]
    for table in dict.fromkeys(dimension.table for dimension in dimensions):
        columns = [
            f"{dimension.sql} AS {dimension.name}"
            for dimension in dimensions
            if dimension.table == table
        ]
        unpivoted = (
            read_table(spark, source, table)
            .selectExpr(*columns)
            .unpivot([], None, "name", "value")
        )
        value_counts.append(unpivoted.groupBy("name", "value").count())
    # Match each value both with and without its punctuation.
    tokenizations = array_distinct(
        array(
            tokens("value"),
            regexp_extract_all(fold_case("value"), lit(_TOKEN_PATTERN), 0),
        )
    )
    values = (
        union_all(value_counts)
        .withColumn("words", explode(tokenizations))
        .groupBy(
            array_join("words", " ").alias("phrase"), lit("value").alias("kind"), "name"
        )
        .agg(expr("min(struct(-count, value)).value AS value"))
    )
    return (
        values.union(
            create_local_df(spark, _iter_model_phrases(), values.schema.toNullable())
        )
        .groupBy("phrase", "kind")
        .agg(sort_array(collect_list(struct("name", "value"))).alias("meanings"))
    )


def _iter_model_phrases() -> Iterator[tuple[str, str, str, str | None]]:
    for kind, terms in (
        ("measure", ASKABLE),
        ("dimension", DIMENSIONS),
        ("condition", CONDITIONS),
    ):
        yield from (
            (phrase, kind, term.name, None) for term in terms for phrase in term.phrases
        )
    for kind, phrases in _GRAMMAR.items():
        yield from ((phrase.strip(), kind, kind, None) for phrase in phrases.split(","))
    for kind, operators in _OPERATOR_PHRASES.items():
        yield from (
            (phrase, kind, op, None)
            for op, phrases in operators.items()
            for phrase in phrases.split(", ")
        )
    for number, month in enumerate(_MONTHS, start=1):
        yield from (
            (phrase, "month", str(number), None) for phrase in {month, month[:3]}
        )
    # Encode a quarter as its first month, and a relative period as its grain and offset from the current period.
    for number, ordinal in enumerate(["first", "second", "third", "fourth"], start=1):
        yield from (
            (phrase, "quarter", str(3 * number - 2), None)
            for phrase in (f"q{number}", f"{ordinal} quarter")
        )
    for grain in ("month", "quarter", "year"):
        yield from (
            (f"{word} {grain}", "relative", f"order_{grain}", offset)
            for word, offset in _RELATIVE_PERIOD_OFFSETS.items()
        )
    yield from (
        ("today", "relative", "order_date", "0"),
        ("yesterday", "relative", "order_date", "-1"),
    )
