"""End-to-end tests for the corpus pipeline on sample documents mixed with synthetic test cases."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from storelens.llm.tables import SCHEMAS, read_corpus_table
from storelens.operators.frames import create_local_df
from tests.llm.corpus import generate_text, replace_words, with_conflicting_columns

CLEAN, COPY, NEAR_COPY, LEAK, NO_TEXT, SHOUTING = range(-6, 0)
FOOTER_TEMPLATE = "Sent from shop number {} by our friendly staff"


def _write(spark, folder, **tables):
    for name in ("documents", "labels", "benchmark"):
        df = create_local_df(spark, tables.get(name, []), SCHEMAS[name])
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tiny, tmp_path_factory):
    """Run the pipeline and return each stage's output, read back from Parquet and keyed by stage name."""
    tables = {
        name: read_corpus_table(spark, tiny, name).collect()
        for name in ("documents", "labels", "benchmark")
    }
    benchmark_text = max((row.text for row in tables["benchmark"]), key=len)
    synthetic_texts = {
        CLEAN: f"{generate_text(0, 200)}\n{FOOTER_TEMPLATE.format(0)}",
        COPY: generate_text(0, 200),
        NEAR_COPY: replace_words(generate_text(0, 200), 50),
        LEAK: f"{generate_text(1, 100)} {replace_words(benchmark_text, 5, 15, 25)}",
        NO_TEXT: None,
        SHOUTING: generate_text(2, 100).upper().replace(" ", "!! "),
        None: generate_text(3, 100),
        **{
            1000 + n: f"{generate_text(n + 10, 100)}\n{FOOTER_TEMPLATE.format(n)}"
            for n in range(12)
        },
    }
    tables["documents"] += [
        (doc_id, text, None, None, None) for doc_id, text in synthetic_texts.items()
    ] * 2
    folder = _write(spark, tmp_path_factory.mktemp("corpus"), **tables)
    corpus_pipeline.run(spark, folder, f"{folder}/out")
    return {
        name: spark.read.parquet(f"{folder}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }


def _ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_removes_expected_documents(stages):
    ids_by_stage = [_ids(df) for df in stages.values()]
    assert all(
        output_ids <= input_ids
        for input_ids, output_ids in zip(ids_by_stage, ids_by_stage[1:])
    )
    assert [{doc_id for doc_id in ids if doc_id < 0} for ids in ids_by_stage] == [
        {CLEAN, COPY, NEAR_COPY, LEAK},
        {CLEAN, COPY, NEAR_COPY, LEAK},
        {CLEAN, LEAK},
        {CLEAN},
        {CLEAN},
    ]
    assert ids_by_stage[-1] == ids_by_stage[-2] and len(ids_by_stage[-1]) > 120


def test_filter_stages_preserve_document_columns_and_update_n_chars(stages):
    *filtered_dfs, _ = stages.values()
    assert all(df.columns == corpus_pipeline.DOCUMENT_COLUMNS for df in filtered_dfs)
    cleaned_df = stages["decontamination"]
    assert cleaned_df.filter(f"doc_id = {CLEAN}").first().text == generate_text(0, 200)
    assert cleaned_df.filter(
        "NOT n_chars <=> length(text) OR text LIKE '%friendly staff%'"
    ).isEmpty()


def test_every_stage_handles_long_text_and_extra_columns(spark, tmp_path):
    folder = _write(spark, tmp_path)
    text = generate_text(0, 60_000)
    docs_df = with_conflicting_columns(
        create_local_df(spark, [(1, text, None, None, len(text))], SCHEMAS["documents"])
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        assert stage(spark, docs_df, folder).collect() == [
            (1, text, None, None, len(text))
        ]
    packed_tokens, doc_tokens = (
        pack(spark, docs_df, folder)
        .selectExpr("sum(length)", "max(doc_tokens)")
        .first()
    )
    assert packed_tokens == doc_tokens > 60_000


def test_empty_tables_produce_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(spark, tmp_path)).isEmpty()
