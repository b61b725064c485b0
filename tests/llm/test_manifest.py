"""Tests for the Merkle manifest against a pure-Python reference. All rows and corrupted copies are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from storelens.llm.manifest import Manifest
from storelens.llm.queries import audit_copy
from storelens.llm.tables import SCHEMAS
from storelens.operators.frames import create_local_df
from tests.llm import plain_manifest
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def _make_row(doc_id, text="a", lang="en", source="web", n_chars=1):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def _make_documents_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, [list(row.values()) for row in rows], SCHEMAS["documents"]
        )
    )


def test_trees_of_varying_height_match_reference(spark, no_broadcast):
    # U+FF5E sorts before the emoji in UTF-8, but after it in UTF-16.
    rows_per_lang = {
        None: 9,
        "": 1,
        "en": 513,
        "de": 64,
        "fr": 8,
        "Z": 2,
        "é": 65,
        "～": 1,
        "😀": 7,
    }
    rng = random.Random(0)
    langs = [lang for lang, count in rows_per_lang.items() for _ in range(count)]
    texts = EDGE_CASE_TEXTS + [f"Text {i}" for i in range(len(langs))]
    ids = rng.sample(range(-500, 5000), len(langs))
    rows = [
        _make_row(*row, rng.choice([None, "-", "é"]), rng.choice([None, -3]))
        for row in zip(ids, texts, langs)
    ]
    copy_rows = [
        row | {"text": ""} if i % 5 == 0 else row for i, row in enumerate(rows)
    ]
    audit_df = audit_copy(
        _make_documents_df(spark, rows), _make_documents_df(spark, copy_rows)
    )
    assert_native_plan(audit_df)
    assert_same_rows(audit_df, plain_manifest.compute_expected_audit(rows, copy_rows))


def test_stored_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = [
        _make_row(None),
        _make_row(1),
        _make_row(1),
        _make_row(1, "b"),
        _make_row(2),
        _make_row(3),
    ]
    Manifest.build(_make_documents_df(spark, rows), str(tmp_path / "v1"), fanout=3)
    manifest = Manifest.open(spark, str(tmp_path / "v1"))
    expected = list(plain_manifest.entries(rows, fanout=3))
    assert manifest.root() == expected[0][2]
    proofs = [
        (row.leaf, [tuple(step) for step in row.proof])
        for row in manifest.proofs().collect()
    ]
    assert sorted(proofs) == sorted(
        (plain_manifest.leaf(row), proof) for row, _, _, proof in expected
    )

    copy_df = _make_documents_df(
        spark, [*rows[:4], _make_row(2, lang="de"), _make_row(4)]
    )
    verification_df = manifest.verify(copy_df).selectExpr(
        "doc_id", "verified", "folded_root IS NULL"
    )
    assert_same_rows(
        verification_df,
        [
            (None, True, False),
            *[(1, True, False)] * 3,
            (2, False, False),
            (3, False, True),
        ],
    )
    assert [
        doc_id for doc_id, _ in collect_sorted_tuples(manifest.unlisted(copy_df))
    ] == [2, 4]
    with pytest.raises(AnalysisException, match="already exists"):
        Manifest.build(copy_df, manifest.folder)


def test_manifest_diff_reports_changed_removed_and_added_rows(spark):
    unchanged_rows = [_make_row(1), _make_row(2, lang=None), _make_row(8, lang="fr")]
    old_rows = [
        *unchanged_rows,
        _make_row(None),
        _make_row(3),
        _make_row(4),
        _make_row(5),
        _make_row(6),
        _make_row(8),
    ]
    new_rows = [
        *unchanged_rows,
        _make_row(None, "b"),
        _make_row(3, None),
        _make_row(4, lang="de"),
        _make_row(5),
        _make_row(5),
        _make_row(7, lang="é"),
    ]
    old_manifest, new_manifest, empty_manifest = (
        Manifest.build(_make_documents_df(spark, rows))
        for rows in (old_rows, new_rows, [])
    )
    changed = [(doc_id, "changed") for doc_id in (None, 3, 4, 5, 8)]
    assert_same_rows(
        new_manifest.changes_since(old_manifest),
        [*changed, (6, "removed"), (7, "added")],
    )
    assert_same_rows(
        empty_manifest.changes_since(old_manifest),
        {(row["doc_id"], "removed") for row in old_rows},
    )
    assert new_manifest.changes_since(new_manifest).isEmpty()
    with pytest.raises(ValueError, match="cannot be compared"):
        new_manifest.changes_since(replace(old_manifest, fields=["text"]))


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    single_row_df = _make_documents_df(spark, [_make_row(5)])
    leaf = plain_manifest.leaf(_make_row(5))
    assert collect_sorted_tuples(audit_copy(single_row_df, single_row_df)) == [
        (5, leaf, leaf, leaf, plain_manifest.digest(), leaf, True)
    ]
    empty_manifest = Manifest.build(_make_documents_df(spark, []))
    assert (
        empty_manifest.root() is None and empty_manifest.verify(single_row_df).isEmpty()
    )
    with pytest.raises(ValueError, match="two children"):
        Manifest.build(single_row_df, fanout=1)
