"""Tests for line-level deduplication on synthetic pages and against a pure-Python reference implementation."""

import math
import re
from collections import Counter, defaultdict

from storelens.llm.line_templates import (
    WILDCARD,
    BoilerplateConfig,
    drop_boilerplate,
    find_boilerplate,
)
from storelens.llm.queries import texts_without_boilerplate
from storelens.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    make_duplicate_and_null_id_rows,
    generate_text,
    replace_words,
)
from tests.support import collect_sorted_tuples


def _compute_expected_cleaned_texts(texts):
    def mask_tokens(line):
        tokens = [
            WILDCARD if re.search("[0-9@]|://", token) else token
            for token in line.split()
        ]
        return line.split() if set(tokens) == {WILDCARD} else tokens

    def get_token_keys(tokens):
        return [
            (len(tokens), *tokens[:2], pos, token) for pos, token in enumerate(tokens)
        ]

    def get_core_support(tokens):
        sorted_counts = sorted(
            (support[token_key] for token_key in get_token_keys(tokens)), reverse=True
        )
        return sorted_counts[math.ceil(len(tokens) * 7 / 10) - 1]

    def extract_template(line):
        if not (tokens := mask_tokens(line)):
            return ()
        leaf = leaves[len(tokens), *tokens[:2]]
        if 2 * get_core_support(tokens) > len(leaf):
            members = [
                other for other in leaf if 2 * get_core_support(other) > len(leaf)
            ]
            return tuple(
                column[0] if len(set(column)) == 1 else WILDCARD
                for column in zip(*members)
            )
        return tuple(
            (
                WILDCARD
                if 2 * support[token_key] < get_core_support(tokens)
                else token_key[-1]
            )
            for token_key in get_token_keys(tokens)
        )

    support, leaves = Counter(), defaultdict(list)
    for tokens in (
        mask_tokens(line) for text in texts.values() for line in text.split("\n")
    ):
        support.update(get_token_keys(tokens))
        leaves[len(tokens), *tokens[:2]].append(tokens)
    parsed = {
        doc_id: [(line, extract_template(line)) for line in text.split("\n")]
        for doc_id, text in texts.items()
    }
    docs_by_template = defaultdict(set)
    for doc_id, lines in parsed.items():
        for _, template in lines:
            docs_by_template[template].add(doc_id)
    frequent_templates = {
        template
        for template, doc_ids in docs_by_template.items()
        if template and len(doc_ids) >= 10
    }
    content_ratios = {
        doc_id: 1
        - sum(
            len(line) + 1
            for line, template in parsed[doc_id]
            if template in frequent_templates
        )
        / (len(texts[doc_id]) + 1)
        for doc_id in texts
    }
    boilerplate_templates = {
        template
        for template in frequent_templates
        if sum(map(content_ratios.get, docs_by_template[template]))
        / len(docs_by_template[template])
        >= 0.2
    }
    templates_to_drop = {
        doc_id: (
            frequent_templates
            if round(content_ratios[doc_id], 9) >= 0.2
            else boilerplate_templates
        )
        for doc_id in texts
    }
    return {
        doc_id: "\n".join(
            line
            for line, template in lines
            if template not in templates_to_drop[doc_id]
        )
        for doc_id, lines in parsed.items()
    }


def test_cleaned_sample_matches_reference(spark, sample):
    texts = dict(
        read_corpus_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    cleaned_df = texts_without_boilerplate(spark, sample)
    assert_native_plan(cleaned_df)
    assert (
        dict(cleaned_df.select("doc_id", "text").collect())
        == _compute_expected_cleaned_texts(texts)
        != texts
    )


def test_masks_variable_fields_and_drops_only_frequent_templates(spark, no_broadcast):
    def make_body(n):
        rare_line = "\nSeen on nine pages only" if n < 9 else ""
        return f"Posted by {generate_text(n, 6)}\n\n{generate_text(n + 100, 40)}\n{n} {n + 1}{rare_line}"

    pages = [
        f"Posted by {generate_text(n + 200, 1)} in the garden tools forum\n{make_body(n)}\nPage {n} of 99"
        for n in range(30)
    ]
    docs_df = documents(spark, [*pages, "Page  1 of 2\nPage 2 of 2", *EDGE_CASE_TEXTS])
    template_counts = dict(
        find_boilerplate(docs_df).groupBy("template").count().collect()
    )
    assert template_counts == {
        "Posted by <*> in the garden tools forum": 30,
        "Page <*> of <*>": 31,
    }
    cleaned_df = drop_boilerplate(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "n_dropped_lines"]
    expected = [
        *((make_body(n), 2) for n in range(30)),
        ("", 2),
        *((text, 0) for text in EDGE_CASE_TEXTS),
    ]
    assert [
        row[1:]
        for row in sorted(
            collect_sorted_tuples(
                cleaned_df.select("doc_id", "text", "n_dropped_lines")
            )
        )
    ] == expected


def test_multiple_templates_can_share_a_leaf(spark):
    line_formats = [
        "Sent by {} from a mobile phone",
        "Sent by {} with our kind regards",
        "Sent by post to {} last week",
    ]
    docs_df = documents(
        spark,
        [
            f"{generate_text(n, 30)}\n{line_formats[n % 3].format(generate_text(n + 100, 1))}"
            for n in range(36)
        ],
    )
    template_counts = dict(
        find_boilerplate(docs_df).groupBy("template").count().collect()
    )
    assert template_counts == {
        line_format.format(WILDCARD): 12 for line_format in line_formats
    }


def test_near_duplicate_document_body_is_not_boilerplate(spark):
    duplicates_df = documents(
        spark,
        [
            f"{generate_text(0, 30)}\n{replace_words(generate_text(1, 30), n + 2)}"
            for n in range(20)
        ],
    )
    assert find_boilerplate(duplicates_df).isEmpty()
    assert (
        collect_sorted_tuples(
            drop_boilerplate(
                duplicates_df, BoilerplateConfig(least_own_share=0)
            ).select("text")
        )
        == [("",)] * 20
    )


def test_footer_of_duplicated_page_is_still_dropped_from_other_pages(spark):
    footer = "Subscribe to our newsletter for more"
    duplicated_page = f"{generate_text(0, 40)}\n{footer}"
    bodies = [generate_text(n, 40) for n in range(1, 13)]
    cleaned_df = drop_boilerplate(
        documents(
            spark, [*(f"{body}\n{footer}" for body in bodies), *[duplicated_page] * 100]
        )
    )
    assert [row.text for row in cleaned_df.orderBy("doc_id").collect()] == [
        *bodies,
        *[duplicated_page] * 100,
    ]


def test_overwrites_existing_n_dropped_lines_column(spark):
    cleaned_df = drop_boilerplate(
        make_duplicate_and_null_id_rows(spark, "Share this").selectExpr(
            "*", "'many' AS n_dropped_lines"
        )
    )
    assert cleaned_df.columns == ["doc_id", "text", "n_dropped_lines"] and {
        row[2] for row in collect_sorted_tuples(cleaned_df)
    } == {0}


def test_counts_duplicate_rows_once_and_handles_empty_input(spark):
    docs_df = make_duplicate_and_null_id_rows(spark, "Share this")
    assert collect_sorted_tuples(
        drop_boilerplate(
            docs_df, BoilerplateConfig(fewest_documents=3, least_own_share=0)
        ).select("text")
    ) == collect_sorted_tuples(docs_df.select("text"))
    cleaned_df = drop_boilerplate(
        docs_df, BoilerplateConfig(fewest_documents=2, least_own_share=0)
    )
    assert collect_sorted_tuples(cleaned_df) == [(7, "", 1), (7, "", 1), (None, "", 1)]
    assert drop_boilerplate(documents(spark, [])).isEmpty()
