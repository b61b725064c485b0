"""Tests that streams converge to the batch result regardless of arrival order, batching, duplicates and restarts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from storelens.sources.keyed_table import KeyedTable
from storelens.streaming import (
    commerce,
    commerce_sql,
    monitoring,
    monitoring_sql,
    retrieval,
    retrieval_sql,
)
from tests.odd_rows import EDGE_CASE_TABLES, change, pdf
from tests.support import (
    assert_matches_sql,
    at,
    run_duckdb_query,
    make_source_table,
    collect_sorted_tuples,
    write_tables,
)

STREAM_CASES = [
    (
        commerce.monthly_revenue_stream,
        "order_items",
        commerce_sql.MONTHLY_REVENUE_STREAM,
    ),
    (
        commerce.inventory_upsert_stream,
        "inventory",
        commerce_sql.INVENTORY_UPSERT_STREAM,
    ),
    (
        monitoring.latency_monitor_stream,
        "agent_traces",
        monitoring_sql.LATENCY_MONITOR_STREAM,
    ),
    (
        monitoring.session_activity_stream,
        "chat_items",
        monitoring_sql.SESSION_ACTIVITY_STREAM,
    ),
    (retrieval.ingest_files_stream, "doc_files", retrieval_sql.INGEST_FILES_STREAM),
    (
        retrieval.sync_vector_index_stream,
        "chunk_changes",
        retrieval_sql.SYNC_VECTOR_INDEX_STREAM,
    ),
]


@pytest.mark.parametrize(
    ("stream", "table", "sql"),
    STREAM_CASES,
    ids=[table for _, table, _ in STREAM_CASES],
)
def test_stream_recovers_from_failure_after_write(
    spark, tiny, workspace, tmp_path, monkeypatch, stream, table, sql
):
    rows = make_source_table(table, run_duckdb_query(tiny, f"FROM {table}").to_pylist())
    input_batches = [
        rows.take(indices)
        for indices in np.array_split(
            np.random.default_rng(5).permutation(len(rows)), 3
        )
    ]
    if table != "order_items":
        input_batches[2] = pa.concat_tables([input_batches[2], input_batches[0]])
    source = write_tables(
        tmp_path,
        retail_orders=run_duckdb_query(tiny, "FROM retail_orders"),
        **{table: input_batches[0]},
    )
    write_tables(tmp_path, **{table: input_batches[1]})
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(self, rows, batch):
        original_upsert(self, rows, batch)
        if batch == 1:
            raise RuntimeError("stopped before the batch was acknowledged")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        stream(spark, source, workspace, batch_bytes=1)

    write_tables(tmp_path, **{table: input_batches[2]})
    recovered_df = stream(spark, source, workspace, batch_bytes=1)
    assert_matches_sql(recovered_df, source, sql)
    assert sorted(stream(spark, source, workspace).inputFiles()) == sorted(
        recovered_df.inputFiles()
    )


def test_late_event_merges_two_session_windows(spark, workspace, tmp_path):
    source = write_tables(
        tmp_path, chat_items=[(1, 7, at(), None), (2, 7, at(minutes=60), None)]
    )
    assert monitoring.session_activity_stream(spark, source, workspace).count() == 2
    write_tables(
        tmp_path, chat_items=[(3, 7, at(minutes=30), None), (1, 7, at(), None)]
    )
    assert collect_sorted_tuples(
        monitoring.session_activity_stream(spark, source, workspace)
    ) == [(7, at(), at(minutes=60), 3)]


def test_late_change_does_not_restore_deleted_chunk(spark, workspace, tmp_path):
    source = write_tables(tmp_path, chunk_changes=[change("a", 2, "delete", "x")])
    write_tables(tmp_path, chunk_changes=[change("a", 1, "insert", "x")])
    assert retrieval.sync_vector_index_stream(
        spark, source, workspace, batch_bytes=1
    ).isEmpty()


def test_invalid_newer_upload_removes_chunks_and_records_failure(
    spark, workspace, tmp_path
):
    source = write_tables(tmp_path, doc_files=EDGE_CASE_TABLES["doc_files"][:1])
    assert retrieval.ingest_files_stream(spark, source, workspace).count() == 4
    write_tables(tmp_path, doc_files=[(3, "rules.pdf", at(3), b"")])
    write_tables(tmp_path, doc_files=[(2, "rules.pdf", at(2), pdf(["late and older"]))])
    assert retrieval.ingest_files_stream(
        spark, source, workspace, batch_bytes=1
    ).isEmpty()
    assert collect_sorted_tuples(retrieval.get_failed_files(workspace)) == [
        ("rules.pdf", 3, "the file is empty")
    ]
