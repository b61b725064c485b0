"""Tests for the Parquet-backed KeyedTable: upserts, point lookups, and version expiry."""

from pathlib import Path

import pytest

from storelens import folders
from storelens.operators.frames import create_local_df
from storelens.sources import keyed_table
from storelens.sources.keyed_table import ExpiredVersionError, KeyedTable
from tests.support import sum_scan_metric, collect_sorted_tuples

KEY_VALUE_SCHEMA = "key string, value bigint"


def _get_stored_bytes(table):
    return sum(file.stat().st_size for file in Path(table.folder).rglob("*.parquet"))


def _upsert_all_keys(table, batch_id):
    rows = [(str(key), batch_id) for key in range(50)]
    table.upsert(
        create_local_df(table.spark, rows, KEY_VALUE_SCHEMA).coalesce(1), batch_id
    )


def _values(df):
    return {value for _, value in collect_sorted_tuples(df)}


def test_upsert_replaces_rows_by_key_compacts_batches_and_rejects_out_of_sequence_ids(
    spark, workspace
):
    table = KeyedTable(
        spark, workspace.path("t"), KEY_VALUE_SCHEMA, ["key"], fold_every=2
    )
    batches = [
        [("a", 1), ("a", 2), (None, 3), ("b", 4)],
        [("a", 5), (None, 6)],
        [("a", 7), ("a", 8)],
        [("c", 0)],
        [],
    ]
    for batch_id, rows in enumerate([*batches, [("c", 9)]]):
        table.upsert(create_local_df(spark, rows, table.schema), batch_id)
    table.upsert(create_local_df(spark, [("replayed", 0)], table.schema), 5)
    assert collect_sorted_tuples(table.read()) == [
        ("a", 7),
        ("a", 8),
        ("b", 4),
        ("c", 9),
        (None, 6),
    ]
    assert collect_sorted_tuples(table.read(version=1)) == [
        ("a", 5),
        ("b", 4),
        (None, 6),
    ]
    # Expect three directories: batch 0, compacted batches 1-4, and batch 5.
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3
    for batch_id in (0, 7):
        with pytest.raises(ValueError, match="another history"):
            table.upsert(table.read(), batch_id)


def test_scattered_key_lookup_scans_small_fraction_of_rows(
    static, tmp_path, monkeypatch
):
    table = KeyedTable(
        static,
        str(tmp_path / "a table"),
        KEY_VALUE_SCHEMA,
        ["key"],
        large_bytes=0,
        group_rows=100,
    )
    table.upsert(
        static.range(60_000).selectExpr(
            "nullif(format_string('é%05d', id), 'é00007') key", "id value"
        ),
        0,
    )
    table.upsert(
        create_local_df(static, [("é00001", -1), ("é02000", -2)], KEY_VALUE_SCHEMA), 1
    )
    expected = {f"é{i:05d}": i for i in range(1, 60_000, 2000)} | {
        "é00001": -1,
        None: 7,
    }
    keys = create_local_df(static, [*zip(expected), ("unknown",)], "key string")
    assert dict(collect_sorted_tuples(table.read(keys))) == expected
    assert sum_scan_metric(table.read(keys), "numOutputRows") < 0.06 * 60_000

    monkeypatch.setattr(keyed_table, "_LOOKED_UP_KEYS", 1)
    clustered_keys = keys.filter("key < 'é03' OR key IS NULL")
    assert dict(collect_sorted_tuples(table.read(clustered_keys))) == {
        "é00001": -1,
        "é02001": 2001,
        None: 7,
    }
    assert sum_scan_metric(table.read(clustered_keys), "numOutputRows") < 0.06 * 60_000


def test_expiry_bounds_storage_without_breaking_readers_of_previous_version(
    static, tmp_path
):
    table = KeyedTable(static, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    reports = []
    sizes = []
    _upsert_all_keys(table, 0)
    for batch_id in range(1, 100):
        previous_snapshot = table.read()
        updates = [(str(key), batch_id) for key in range(batch_id % 5, 50, 5)]
        table.upsert(
            create_local_df(static, updates, KEY_VALUE_SCHEMA).coalesce(1), batch_id
        )
        reports.append(table.expire(keep=2))
        sizes.append(_get_stored_bytes(table))
        assert batch_id % 7 or _values(previous_snapshot) == set(
            range(batch_id - 5, batch_id)
        )
    report = reports[-1]
    assert (
        max(sizes[50:]) <= 1.1 * max(sizes[:25])
        and sum(r.removed_bytes for r in reports) > 10 * report.kept_bytes
    )
    assert (report.kept, report.expired, report.left_over) == (
        range(98, 100),
        range(97, 98),
        [],
    )
    assert [_values(table.read(version=v)) for v in report.kept] == [
        set(range(94, 99)),
        set(range(95, 100)),
    ]
    with pytest.raises(ExpiredVersionError, match="it has versions 98 to 99"):
        table.read(version=97)

    files = sorted(tmp_path.rglob("*"))
    assert table.expire(keep=2) == report._replace(expired=range(0), removed_bytes=0)
    assert sorted(tmp_path.rglob("*")) == files


def test_interrupted_expiry_preserves_retained_versions_and_completes_on_retry(
    static, tmp_path, monkeypatch
):
    table = KeyedTable(static, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fold_every=2)
    original_remove = folders.remove_own
    for batch_id in range(7):
        _upsert_all_keys(table, batch_id)

    def remove_then_fail(spark, version):
        original_remove(spark, version)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(folders, "remove_own", remove_then_fail)
        table.expire(keep=2)
    assert [_values(table.read(version=version)) for version in table.versions()] == [
        {5},
        {6},
    ]
    assert table.expire(keep=2).removed_bytes > 0 and _values(
        table.read(version=5)
    ) == {5}


def test_expiry_reports_but_does_not_delete_folders_from_other_runs(
    static, tmp_path, monkeypatch
):
    table = KeyedTable(static, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], fold_every=2)
    for batch_id in range(4):
        _upsert_all_keys(table, batch_id)
    monkeypatch.setattr(folders, "_own_versions", set())
    report = table.expire(keep=1)
    assert (report.kept, report.removed_bytes) == (range(3, 4), 0)
    assert report.left_over and all(
        Path(folder).exists() for folder in report.left_over
    )
