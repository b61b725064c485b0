"""Tests for license detection on synthetic documents and against brute-force Dice scoring of all passages."""

import random
import textwrap
from collections import Counter
from itertools import pairwise

from storelens.llm.license_texts import (
    LICENSE_TEXTS,
    LicenseTemplate,
    build_default_templates,
)
from storelens.llm.licenses import match_licenses, scan_licenses
from storelens.llm.queries import document_licenses
from storelens.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    make_duplicate_and_null_id_rows,
    generate_text,
)
from tests.support import assert_same_rows


def _detect_licenses(spark, texts):
    return [
        row.licenses
        for row in scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    ]


def _find_matches_brute_force(text, templates, percent):
    """Find license matches by computing the bigram Dice coefficient of every word span against every template."""
    doc_bigrams, passages = list(pairwise(text.replace(".", "").split())), []
    for template in templates:
        template_bigrams, best_by_end = Counter(pairwise(template.text.split())), {}
        for start in range(len(doc_bigrams)):
            spans = [
                Counter(doc_bigrams[start : end + 1])
                for end in range(start, len(doc_bigrams))
            ]
            spans_with_name = [
                span
                for span in spans
                if span.keys() >= set(pairwise(template.name.split()))
            ]
            span_stats = [
                (
                    (span & template_bigrams).total(),
                    span.total() + template_bigrams.total(),
                    span.total(),
                )
                for span in spans_with_name
            ]
            overlap, total_size, length = max(
                span_stats, key=lambda stats: stats[0] / stats[1], default=(0, 1, 0)
            )
            if (
                doc_bigrams[start] in template_bigrams
                and 200 * overlap >= percent * total_size
            ):
                candidate, end = (
                    2 * overlap / total_size,
                    start,
                    4 * overlap - total_size,
                ), start + length - 1
                best_by_end[end] = max(best_by_end.get(end, candidate), candidate)
        passages += [
            (score, dice, template.license, start, end)
            for end, (dice, start, score) in best_by_end.items()
        ]
    votes = Counter(
        max((p for p in passages if p[3] <= i <= p[4]), default=None)
        for i in range(len(doc_bigrams))
    )
    return [
        (p[3], p[4] - p[3] + 2, p[2], p[1])
        for p in passages
        if 2 * votes[p] > p[4] - p[3] + 1
    ]


def test_size_bounds_preserve_all_matches_in_multi_sentence_texts(spark):
    rng = random.Random(0)
    template_words = [rng.choices("abcd", k=rng.randint(0, 20)) for _ in range(12)]
    templates = [
        LicenseTemplate(f"L{n:02}", "permissive", " ".join(w), " ".join(w[: n % 4]))
        for n, w in enumerate(template_words)
    ]
    texts = [
        " ".join(rng.choices([*"abcde", "a.", "b\n"], k=rng.randint(0, 40)))
        for _ in range(400)
    ]
    expected = [
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in _find_matches_brute_force(text, templates, 70)
    ]
    assert len(expected) > 100
    assert_same_rows(
        match_licenses(documents(spark, texts), templates, percent=70).drop("terms"),
        expected,
    )


def test_classifies_common_notices_and_title_blocks(spark):
    lgpl_text = LICENSE_TEXTS["LGPL-3.0"].replace("program", "library")
    expected = {
        "This project is licensed under the MIT License.": ["MIT"],
        "The code is available under the MIT licence, see the file for details": [
            "MIT"
        ],
        "Copyright 2020 Acme Corp, all rights reserved.": [
            "LicenseRef-All-Rights-Reserved"
        ],
        "This photo is licensed under CC BY-NC 3.0.": ["CC-BY-NC-3.0"],
        "It is licensed under the Creative Commons Attribution-NonCommercial 3.0 Unported License": [
            "CC-BY-NC-3.0"
        ],
        lgpl_text: ["LGPL-3.0"],
        lgpl_text.replace("version 3", "version 2.1"): ["LGPL-2.1"],
        f"GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n{generate_text(0, 900)}": [
            "LGPL-3.0"
        ],
        f"Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n{generate_text(1, 900)}": [
            "CC0-1.0"
        ],
        f"Copyright (c) 2020 Acme Corp.\nAll rights reserved.\n\n{LICENSE_TEXTS['BSD-2-Clause']}": [
            "BSD-2-Clause"
        ],
        "Released under the MIT License. Pictures: all rights reserved.": [
            "LicenseRef-All-Rights-Reserved",
            "MIT",
        ],
        "Distributed under the terms of the Zorblat Public License, version 2.0": [],
        "SPDX-License-Identifier: Zorblat": [],
        LICENSE_TEXTS["Apache-2.0"].replace("Apache", "Zorblat"): [],
    }
    assert dict(zip(expected, _detect_licenses(spark, list(expected)))) == expected


def test_each_template_matches_only_its_own_license(spark):
    templates = build_default_templates()
    assert _detect_licenses(spark, [template.text for template in templates]) == [
        [t.license] for t in templates
    ]


def test_detects_wrapped_commented_and_embedded_notices(spark):
    header = "\n".join(
        f" * {line.strip()}"
        for line in LICENSE_TEXTS["GPL-2.0"].replace("program", "tool").splitlines()
    )
    texts = [
        f"/*\n * Copyright 2020 Example Org\n *\n{header}\n */\n\nint main() {{}}",
        f"Copyright (c) 2021 A. Person\n\n{LICENSE_TEXTS['BSD-3-Clause'].upper()}",
        f"{generate_text(0, 200)}. Released under the MIT licence! {generate_text(1, 200)}",
        "We compared the MIT License with the Apache License in class.",
        "Released under the Zorblat License.",
    ]
    assert _detect_licenses(spark, texts) == [
        ["GPL-2.0"],
        ["BSD-3-Clause"],
        ["MIT"],
        [],
        [],
    ]


def test_detects_full_licenses_inside_longer_texts(spark):
    prefix, suffix = (textwrap.fill(generate_text(seed, 300)) for seed in (0, 1))
    texts = [
        f"{prefix}\n{textwrap.fill(' '.join(text.split()), 50)}\n{suffix}"
        for text in LICENSE_TEXTS.values()
    ]
    bsd_paragraphs = LICENSE_TEXTS["BSD-3-Clause"].replace(". ", ".\n\n")
    texts += [
        f"All rights reserved.\n{prefix}\n\n{bsd_paragraphs}\n\n{suffix}",
        "All rights reserved.\n" * 2000,
    ]
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    assert _detect_licenses(spark, texts) == [
        *([name] for name in LICENSE_TEXTS),
        ["BSD-3-Clause", all_rights_reserved],
        [all_rights_reserved],
    ]
    assert all(
        "warranties" in LICENSE_TEXTS[name]
        for name in ("MIT", "ISC", "Unlicense", "Apache-2.0")
    )


def test_reports_most_restrictive_license_per_document(spark):
    text = "Released under the MIT License.\nPictures: Licensed under CC BY-NC 4.0."
    licenses_df = scan_licenses(make_duplicate_and_null_id_rows(spark, text))
    assert_same_rows(
        licenses_df,
        [(7, "CC-BY-NC-4.0", "non-commercial", 1.0, ["CC-BY-NC-4.0", "MIT"])],
    )


def test_reports_licenses_only_for_sample_documents_with_a_notice(spark, sample):
    licenses_df = document_licenses(spark, sample)
    assert_native_plan(licenses_df)
    rows = licenses_df.join(
        read_corpus_table(spark, sample, "documents"), "doc_id"
    ).collect()
    assert len(rows) == 1000 and any(row.license == "MIT" for row in rows)
    for row in rows:
        assert (
            "MIT" in row.licenses
            or "Released under the MIT License." not in row.text.split("\n")
        )
        assert not row.licenses or any(
            word in row.text.lower() for word in ("licens", "rights")
        )


def test_edge_case_texts_and_empty_inputs_return_no_matches(spark):
    assert _detect_licenses(spark, EDGE_CASE_TEXTS) == [[]] * len(EDGE_CASE_TEXTS)
    assert scan_licenses(documents(spark, [])).isEmpty()
    assert match_licenses(
        documents(spark, ["All rights reserved."]), templates=[]
    ).isEmpty()
