"""Tests for spaced-seed decontamination against a brute-force comparison of all windows."""

import random
import re
from itertools import combinations

import pytest

from storelens.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from storelens.llm.queries import benchmark_contamination
from storelens.llm.tables import SCHEMAS, read_corpus_table
from storelens.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    make_duplicate_and_null_id_rows,
    generate_text,
    replace_words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples

BENCHMARK_ITEM = generate_text(100, 13)


def _make_benchmark_df(spark, *texts):
    return create_local_df(spark, enumerate(texts), SCHEMAS["benchmark"])


def _words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def _find_overlaps_brute_force(texts, items):
    for doc_id, doc_words in enumerate(map(_words, texts)):
        for item_id, item_words in enumerate(map(_words, items)):
            length = min(13, len(item_words))
            for doc_start in range(len(doc_words) - length + 1 if length >= 8 else 0):
                for item_start in range(len(item_words) - length + 1):
                    mismatches = sum(
                        a != b
                        for a, b in zip(
                            doc_words[doc_start : doc_start + length],
                            item_words[item_start:],
                        )
                    )
                    if mismatches <= (2 if length == 13 else 0):
                        yield doc_id, item_id, len(
                            item_words
                        ), doc_start, item_start, length, mismatches


def test_overlaps_match_brute_force_with_many_random_matches(spark, no_broadcast):
    rng = random.Random(0)
    texts, items = (
        [" ".join(rng.choices("ab", k=size)) for size in sizes]
        for sizes in (range(45), range(5, 25))
    )
    overlaps_df = find_overlaps(
        documents(spark, texts), _make_benchmark_df(spark, *items)
    )
    assert_native_plan(overlaps_df)
    expected = sorted(_find_overlaps_brute_force(texts, items))
    assert (
        len(expected) > 100 and sorted(collect_sorted_tuples(overlaps_df)) == expected
    )


def test_matching_tolerates_any_two_substitutions_but_not_three(spark):
    perturbed_texts = [
        replace_words(BENCHMARK_ITEM, *positions)
        for positions in combinations(range(13), 2)
    ]
    docs_df = documents(
        spark,
        [
            replace_words(BENCHMARK_ITEM, 2, 6, 10),
            BENCHMARK_ITEM.upper().replace(" ", ",\n"),
            *perturbed_texts,
        ],
    )
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, _make_benchmark_df(spark, BENCHMARK_ITEM))
    ) == collect_sorted_tuples(docs_df.filter("doc_id = 0"))


def test_item_share_distinguishes_partial_from_full_overlap(spark):
    item = f"{BENCHMARK_ITEM} {generate_text(101, 39)}"
    docs_df = documents(
        spark,
        [
            f"{generate_text(0, 50)} {BENCHMARK_ITEM} {generate_text(1, 50)}",
            f"{item} {item}",
            generate_text(2, 50),
        ],
    )
    flags_df = flag_contaminated(
        docs_df, _make_benchmark_df(spark, item, item, None, "")
    )
    # The last matching window extends two words past the quotation, since those count as two substitutions.
    assert collect_sorted_tuples(flags_df) == [
        (0, True, 2, 15 / 52),
        (1, True, 2, 1),
        (2, False, 0, 0),
    ]


def test_rejects_masks_that_could_miss_a_window():
    with pytest.raises(ValueError, match="miss a window"):
        MatchConfig(masks=("1111011",))


def test_flags_sample_documents_containing_benchmark_items(spark, sample):
    items = [
        " ".join(_words(row.text))
        for row in read_corpus_table(spark, sample, "benchmark").collect()
    ]
    text_by_id = {
        row.doc_id: " ".join(_words(row.text))
        for row in read_corpus_table(spark, sample, "documents").collect()
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in text_by_id.items()
        if any(item in text for item in items)
    }
    flags = benchmark_contamination(spark, sample).collect()
    assert len(flags) == len(text_by_id) and exact_match_ids
    assert exact_match_ids <= {row.doc_id for row in flags if row.contaminated}
    assert all(row.item_share > 0.3 for row in flags if row.contaminated)


def test_handles_edge_case_rows_and_empty_tables(spark):
    benchmark_df = _make_benchmark_df(spark, BENCHMARK_ITEM)
    flags_df = flag_contaminated(
        documents(spark, [f"{EDGE_CASE_TEXTS[-1]} {BENCHMARK_ITEM}", *EDGE_CASE_TEXTS]),
        benchmark_df,
    )
    assert [row[1] for row in sorted(collect_sorted_tuples(flags_df))] == [True] + [
        False
    ] * len(EDGE_CASE_TEXTS)
    assert collect_sorted_tuples(
        flag_contaminated(
            make_duplicate_and_null_id_rows(spark, BENCHMARK_ITEM),
            benchmark_df.union(benchmark_df),
        )
    ) == [(7, True, 1, 1)]
    assert collect_sorted_tuples(
        flag_contaminated(documents(spark, [BENCHMARK_ITEM]), _make_benchmark_df(spark))
    ) == [(0, False, 0, 0)]
    assert flag_contaminated(documents(spark, []), benchmark_df).isEmpty()


def test_benchmark_over_broadcast_limit_uses_salted_join_with_same_result(spark):
    items = [generate_text(101, 8), BENCHMARK_ITEM]
    texts = [
        *(f"{generate_text(n, 5)} {items[0]}" for n in range(600)),
        replace_words(BENCHMARK_ITEM, 2, 9),
        generate_text(700, 30),
        None,
    ]
    overlaps_df = find_overlaps(
        documents(spark, texts), _make_benchmark_df(spark, *items), broadcast_bytes=1000
    )
    plan = get_physical_plan(overlaps_df)
    assert (
        "SortMergeJoin" in plan
        and "_left_lane" in plan
        and "BroadcastHashJoin Inner" not in plan
    )
    assert_same_rows(overlaps_df, list(_find_overlaps_brute_force(texts, items)))


def test_small_file_with_large_seed_table_is_not_broadcast(spark, tmp_path):
    _make_benchmark_df(
        spark, *(generate_text(n, 100) for n in range(1500))
    ).write.parquet(str(tmp_path / "items"))
    overlaps_df = find_overlaps(
        documents(spark, [BENCHMARK_ITEM]), spark.read.parquet(str(tmp_path / "items"))
    )
    assert "BroadcastHashJoin Inner" not in get_physical_plan(overlaps_df)
    assert "BroadcastHashJoin Inner" in get_physical_plan(
        find_overlaps(
            documents(spark, [BENCHMARK_ITEM]),
            _make_benchmark_df(spark, BENCHMARK_ITEM),
        )
    )
