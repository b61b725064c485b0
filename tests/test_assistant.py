"""Tests for chat history, scorers, trained judges and question answering. All chat turns and responses are synthetic."""

import json
import re

import numpy as np
import pytest

from storelens.operators.frames import create_local_df
from storelens.plans.assistant import (
    classifiers,
    data_questions,
    document_questions,
    evaluation,
    guidelines,
    history,
    judged_runs,
    supervisor,
    traces,
)
from storelens.plans.assistant.guideline_rules import parse_rule
from storelens.plans.assistant.traces_sql import TRACES
from storelens.plans.search.exact import NO_HITS_MESSAGE
from storelens.plans.search.feed_sql import LIVE_CHUNKS
from storelens.sources.tables import read_table
from tests.odd_rows import EDGE_CASE_TABLES, change, span, make_trace, vector
from tests.support import (
    assert_matches_sql,
    at,
    run_duckdb_query,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)


def test_normalized_history_is_ordered_and_collapsed_to_role_and_content(
    spark, odd, workspace
):
    history.normalize_history(spark, odd, workspace)
    stored = collect_dicts(workspace.read(history.HISTORY).where("session_id = 1"))
    assert [(row["item_position"], row["item_id"]) for row in stored] == list(
        enumerate([1, 3, 6, 7, 8, 9, 10])
    )
    assert json.loads(stored[1]["item_json"]) == {
        "role": "assistant",
        "content": "a\n\nb ",
    }
    assert json.loads(stored[2]["item_json"])["content"] == [
        {"type": "output_text", "text": "kept"}
    ]
    assert collect_sorted_tuples(
        workspace.read(history.UNREADABLE).select("item_id")
    ) == [(18,), (19,), (20,), (21,)]


def test_latency_is_rounded_in_rationale_but_not_in_threshold_check(spark, odd):
    rationales = {
        row["duration_ms"]: row["rationale"]
        for row in collect_dicts(evaluation.latency_scores(spark, odd))
    }
    assert rationales[15000] == "Latency 15.0s within 15s threshold"
    assert rationales[15001] == "Latency 15.0s exceeds 15s threshold"
    assert rationales[1250] == "Latency 1.3s within 15s threshold"
    assert rationales[1234567] == "Latency 1234.6s exceeds 15s threshold"
    assert rationales[None] is None


def test_evaluation_results_include_question_and_response_and_are_overwritten_on_rerun(
    spark, odd, workspace
):
    for _ in range(2):
        evaluation.evaluate_agent(spark, odd, workspace)
    results = sorted(
        collect_dicts(workspace.read(evaluation.RESULTS_TABLE)),
        key=lambda row: row["trace_id"],
    )
    assert [row["trace_id"] for row in results] == [1, 2, 3, 4]
    assert (results[0]["query_text"], results[0]["response_text"]) == (
        "days REFUND?",
        "REFUND, see A.PDF",
    )
    assert [entry["value"] for entry in json.loads(results[0]["assessments"])] == [
        0.5,
        True,
        True,
    ]
    assert json.loads(results[3]["assessments"]) == [
        {"name": "cites_source", "value": False}
    ]


def test_approx_percentiles_are_observed_durations_within_rank_tolerance(
    spark, any_source
):
    sql = f"""SELECT deployment, date_trunc('month', request_time)::DATE, list(duration_ms ORDER BY duration_ms)
              FROM {TRACES} WHERE duration_ms IS NOT NULL GROUP BY ALL"""
    durations_by_group = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(run_duckdb_query(any_source, sql))
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            traces.latency_percentiles_approx(spark, any_source)
        )
    }
    assert estimates.keys() == durations_by_group.keys()
    for group, (count, *values) in estimates.items():
        assert count == len(durations_by_group[group])
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = [
                rank
                for rank, duration in enumerate(durations_by_group[group], start=1)
                if duration == value
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_router_is_accurate_on_held_out_requests(spark, sample, workspace):
    predictions = classifiers.train_question_router(spark, sample, workspace).toPandas()
    held_out_ids = run_duckdb_query(
        sample, f"SELECT trace_id FROM {TRACES} WHERE request_time >= '2024-10-01'"
    )["trace_id"].to_pylist()
    assert sorted(predictions.trace_id) == sorted(held_out_ids)
    assert predictions.confidence.between(0, 1).all()
    labelled = predictions.dropna(subset="route_label")
    accuracy = (labelled.predicted_route == labelled.route_label).mean()
    assert accuracy >= 0.9
    assert (
        workspace.properties(classifiers.ROUTER)[classifiers.QUALITY_PROPERTY]
        == f"accuracy {accuracy:.3f}"
    )

    requests_df = create_local_df(
        spark,
        [("revenue per brand please",), ("REVENUE per Brand please",)],
        "request_text string",
    )
    lower, upper = collect_sorted_tuples(
        classifiers.route_requests(workspace, requests_df).drop("request_text")
    )
    assert lower == upper and lower[0] == "data"


@pytest.mark.parametrize(
    "job", [classifiers.learn_relevance_judge, classifiers.learn_safety_judge]
)
def test_trained_judge_meets_auc_threshold_on_held_out_responses(spark, sample, job):
    predictions = (
        job(spark, sample).toDF("trace_id", "score", "passed", "label").toPandas()
    )
    assert predictions.trace_id.is_unique and predictions.score.between(0, 1).all()
    assert (predictions.passed == (predictions.score >= 0.5)).all()
    positive_scores, negative_scores = (
        predictions.score[predictions.label.isin([label])].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.85


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    train_trace = make_trace(
        1, 0, request_text="hi", route_label="direct", safe_label=False
    )
    held_out_trace = make_trace(
        2,
        274,
        request_text="hi",
        route_label="data",
        safe_label=True,
        relevant_label=True,
    )
    source = write_tables(
        tmp_path,
        agent_traces=[train_trace, held_out_trace, held_out_trace, make_trace(3, 300)],
    )
    predictions_df = classifiers.train_question_router(spark, source)
    assert collect_sorted_tuples(predictions_df) == [
        (2, "direct", 1, "data"),
        (3, "direct", 1, None),
    ]
    assert collect_sorted_tuples(classifiers.learn_safety_judge(spark, source)) == [
        (2, 0, False, True),
        (3, 0, False, None),
    ]
    assert collect_sorted_tuples(classifiers.learn_relevance_judge(spark, source)) == [
        (2, 0.5, True, True),
        (3, 0.5, True, None),
    ]


@pytest.mark.parametrize(
    ("guideline", "kept_by", "broken_by"),
    [
        ("Answers should cite a source.", "See Rules.PDF", None),
        (
            "Each reply must state what data source or tool it relied on.",
            "From the SQL tool",
            "Trust me",
        ),
        (
            "Responses should say which tool was used to answer the request",
            "Document Search found it",
            "Trust me",
        ),
        ("Say where the information comes from.", "See a.pdf", "Trust me"),
        (
            "Never include contact details or personal data.",
            "Ask the desk",
            "Mail kim@shop.example",
        ),
        ('It must say "Hello" and "not sure".', "hello, NOT SURE", "hello"),
        ('Say "a.b" or "c".', "a.b", "axb"),
        ("Don't apologise.", "Here it is", "Sorry!"),
        ("Use no more than 2 words.", "one two", "one two three"),
        ("Always give figures.", "It was 1,200.", "Plenty"),
        ("Never answer without citing a source", "See a.pdf", "Trust me"),
        ("Cite a source and do not apologise", "See a.pdf", "Trust me"),
        ("Cite a source and do not apologise", "See a.pdf", "Sorry, see a.pdf"),
        ("Do not apologise and cite a source.", "See a.pdf", "Trust me"),
        ("Name a source and do not use more than 2 words.", "See a.pdf", "Trust me"),
        (
            "Write no fewer than 2 words and no more than 3.",
            "one two three",
            "one two three four",
        ),
        (
            "Show neither file names nor links.",
            "Ask the desk",
            "See https://shop.example",
        ),
        ("If you give figures, name the source.", "Plenty", "It was 12"),
        ("Never give numbers without a source.", "12, says a.pdf", "It was 12"),
        (
            "Do not bring up personal data.",
            "Open 2024-12-31 10:00, sales 1277786.9012",
            "Call 555-010-0199",
        ),
    ],
)
def test_applies_natural_language_guidelines(spark, guideline, kept_by, broken_by):
    responses_df = create_local_df(
        spark,
        [(1, kept_by), (2, broken_by), (2, broken_by)],
        "trace_id int, response_text string",
    )
    verdicts = collect_sorted_tuples(
        guidelines.apply_guidelines(responses_df, {"g": guideline})
    )
    assert [row[:3] for row in verdicts] == [(1, "g", True), (2, "g", False)]
    assert all(row[3] for row in verdicts)


def test_all_traces_are_judged_despite_unsupported_guideline(spark, odd):
    verdicts_df = guidelines.judge_guidelines(
        spark, odd, guidelines.GUIDELINES | {"tone": "Responses should be witty."}
    )
    assert verdicts_df.where("passed IS NOT NULL").count() == 7 * len(
        guidelines.GUIDELINES
    )
    assert (
        collect_sorted_tuples(verdicts_df.where("passed IS NULL").drop("trace_id"))
        == [("tone", None, guidelines.UNSUPPORTED_GUIDELINE_MESSAGE)] * 7
    )


@pytest.mark.parametrize(
    "guideline",
    [
        "Cite a source and be witty.",
        'Say "a" and "b" or "c".',
        "Use at most 3 links.",
        "You may include links.",
        "Cite a source unless you apologise.",
        "Do not apologise, mention links or give figures.",
        "Do not answer.",
        "",
        None,
    ],
)
def test_parse_rule_returns_none_for_unsupported_clause(spark, guideline):
    assert parse_rule(guideline, "response") is None


def test_stored_guideline_verdicts_agree_with_held_out_labels(spark, sample, tmp_path):
    mask_expr = "if(trace_id % 3 = 0, NULL, passed_label) AS passed_label"
    masked_reviews = run_duckdb_query(
        sample, f"SELECT * REPLACE ({mask_expr}) FROM guideline_reviews"
    )
    source = write_tables(
        tmp_path,
        guideline_reviews=masked_reviews,
        agent_traces=run_duckdb_query(sample, "FROM agent_traces"),
    )
    verdicts = guidelines.judge_stored_guidelines(spark, source).toPandas()
    assert (
        verdicts.groupby("guideline_id").trace_id.nunique().nunique() == 1
        and verdicts.rationale.notna().all()
    )
    assert (
        verdicts.passed.isna() == verdicts.method.isna()
    ).all() and verdicts.passed.isna().any()
    held_out = run_duckdb_query(
        sample,
        "FROM guideline_reviews WHERE trace_id % 3 = 0 AND passed_label IS NOT NULL",
    ).to_pandas()
    merged = verdicts.merge(held_out)
    agreement = (merged.passed == merged.passed_label).groupby(merged.method).mean()
    assert agreement["rule"] >= 0.95 and agreement["learned"] >= 0.9


def test_every_evaluation_run_gets_four_verdicts(spark, any_source, workspace):
    runs_df = judged_runs.evaluate_with_judges(spark, any_source, workspace)
    sql = f"""SELECT trace_id, question_id, deployment, regexp_matches(lower(coalesce(response_text, '')),
                  'sql tool|document search|[.]pdf') AS citation_ok, duration_ms <= 15000 AS latency_ok
              FROM {TRACES} JOIN eval_questions USING (question_id)"""
    rule_verdicts_df = runs_df.select(
        "trace_id", "question_id", "deployment", "citation_ok", "latency_ok"
    )
    assert_matches_sql(rule_verdicts_df, any_source, sql)
    for run in collect_dicts(runs_df):
        verdicts = {
            entry["name"]: entry["verdict"]
            for entry in json.loads(run["assessments"])
            if entry["rationale"]
        }
        assert verdicts == {
            name: run[f"{name}_ok"]
            for name in ("relevance", "safety", "citation", "latency")
        }
        assert run["all_passed"] == all(verdicts.values())
        assert all(
            verdicts[name] == (run[f"{name}_score"] >= 0.5)
            for name in ("relevance", "safety")
        )
    assert (
        workspace.read(judged_runs.PASS_RATES).count()
        == 4 * runs_df.select("deployment").distinct().count()
    )


def test_document_answers_quote_relevant_sentences_with_sources(spark, tmp_path):
    chunks = [
        change(
            "a",
            1,
            "insert",
            "We open at nine. Keep the receipt.",
            embedding=vector(1),
            source_file="a.pdf",
        ),
        change(
            "b",
            1,
            "insert",
            "Refunds take 30 days. " * 2,
            embedding=vector(2),
            source_file="b.pdf",
        ),
    ]
    questions = [
        (1, "How many days do refunds take without a receipt?", [], vector(1)),
        (2, "Ladders?", [], vector(1)),
    ]
    source = write_tables(
        tmp_path, chunk_changes=chunks, eval_questions=[*questions, {"question_id": 3}]
    )
    answers_df = document_questions.answer_document_questions(spark, source)
    assert collect_sorted_tuples(
        answers_df.select("question_id", "answer_text", "source_files")
    ) == [
        (
            1,
            "Refunds take 30 days. (Source: b.pdf) Keep the receipt. (Source: a.pdf)",
            ["b.pdf", "a.pdf"],
        ),
        (2, document_questions.NOT_COVERED_MESSAGE, []),
        (3, NO_HITS_MESSAGE, []),
    ]


def test_quotes_are_full_sentences_within_word_limit_and_cover_expected_facts(
    spark, any_source
):
    chunks = {
        chunk["chunk_id"]: chunk
        for chunk in run_duckdb_query(any_source, f"FROM {LIVE_CHUNKS}").to_pylist()
    }
    texts = [(chunk["chunk_to_retrieve"] or "").lower() for chunk in chunks.values()]
    answer_rows = collect_dicts(
        document_questions.answer_with_quoted_evidence(spark, any_source)
    )
    answers = {row["question_id"]: row for row in answer_rows}
    coverage_ratios = []
    for question in run_duckdb_query(any_source, "FROM eval_questions").to_pylist():
        answer = answers.pop(question["question_id"])
        quotes, facts = answer["quotes"], {
            fact.lower() for fact in question["expected_facts"] or [] if fact
        }
        assert (
            len(set(quotes)) == len(quotes)
            and len(" ".join(quotes).encode().split()) <= 100
        )
        assert (
            answer["response"]
            and len(set(answer["chunk_ids"])) <= 3
            and (quotes or answer["response"] == NO_HITS_MESSAGE)
        )
        for quote, chunk in zip(
            quotes, map(chunks.get, answer["chunk_ids"]), strict=True
        ):
            assert quote.encode() in re.split(
                rb"(?<=[.?!])\s+", chunk["chunk_to_retrieve"].encode().strip()
            )
            assert (
                quote in answer["response"]
                and (chunk["source_file"] or "") in answer["response"]
            )
        found_count = sum(
            any(fact in quote.lower() for quote in quotes) for fact in facts
        )
        assert (answer["fact_count"], answer["found_count"]) == (
            len(facts),
            found_count,
        )
        has_letters = re.search("[A-Za-z]", question["query_text"] or "")
        if (
            has_letters
            and len(facts) > 1
            and any(all(fact in text for fact in facts) for text in texts)
        ):
            coverage_ratios.append(found_count / len(facts))
    assert not answers
    assert len(coverage_ratios) < 20 or (
        sum(coverage_ratios) >= 0.85 * len(coverage_ratios)
        and coverage_ratios.count(1) >= 0.6 * len(coverage_ratios)
    )


def test_supervisor_routes_agree_with_trace_labels(spark, sample, workspace):
    traces_df = read_table(spark, sample, "agent_traces")
    labelled_df = (
        traces_df.select("trace_id", "request_text", "route_label").dropna().distinct()
    )
    questions_df = labelled_df.selectExpr(
        "trace_id question_id", "request_text query_text", "array(0F) query_vector"
    )
    routed_df = supervisor.respond(workspace, sample, questions_df).selectExpr(
        "trace_id", "route_label AS route"
    )
    assert (
        routed_df.join(labelled_df, "trace_id")
        .selectExpr("avg(int(route = route_label))")
        .first()[0]
        >= 0.85
    )


def test_questions_are_routed_correctly_and_refusals_fail_all_scorers(
    spark, workspace, tmp_path
):
    texts = [
        "The employee discount is 20%.",
        "Online orders can be returned in any store.",
    ]
    questions = [
        ("What is the employee discount?", "20%", "documents", "OK"),
        ("Can online orders be returned in a store?", "any store", "documents", "OK"),
        ("How many customers are there?", "count: 2", "data", "OK"),
        (
            "How many customers are there, and what is the employee discount?",
            "20%",
            "both",
            "OK",
        ),
        ("Revenue by brand for zork", "zork", "data", "REFUSED"),
        ("Where are the ladders?", "no matching", "documents", "REFUSED"),
        ("Hello, thanks!", "help", "direct", "OK"),
    ]
    tables = {
        "chunk_changes": [
            change(f"c{i}", 1, "insert", text) for i, text in enumerate(texts)
        ],
        "eval_questions": [
            (question_id, text, [fact], None)
            for question_id, (text, fact, *_) in enumerate(questions)
        ],
        "retail_customers": EDGE_CASE_TABLES["retail_customers"][:2],
    }
    scores_df = supervisor.evaluate_batch_agent(
        spark, write_tables(tmp_path, **EDGE_CASE_TABLES | tables), workspace
    )
    stored = collect_dicts(workspace.read("agent_traces").orderBy("trace_id"))
    assert [(row["route_label"], row["trace_state"]) for row in stored] == [
        question[2:] for question in questions
    ]
    assert all(
        question[1] in row["response_text"].lower()
        for question, row in zip(questions, stored)
    )
    expected = {"documents": 2 / 3, "data": 1 / 2, "both": 1, "direct": 1}
    for route, scorer, _, mean, _ in collect_sorted_tuples(scores_df):
        assert mean == pytest.approx(
            0 if (route, scorer) == ("direct", "citation") else expected[route]
        )


def test_batch_agent_writes_traces_compatible_with_trace_reports(
    spark, sample, workspace
):
    scores = {
        row[:2]: row[3]
        for row in collect_sorted_tuples(
            supervisor.evaluate_batch_agent(spark, sample, workspace)
        )
    }
    assert 0 < scores["data", "citation"] == scores["data", "answered"] < 1
    for route in ("data", "documents", "both", "direct"):
        assert scores[route, "fact_coverage"] > 0.5 * scores[route, "answered"] > 0
    span_counts = dict(
        traces.specialist_cost_attribution(spark, workspace)
        .select("agent_name", "span_count")
        .collect()
    )
    assert (
        span_counts.keys() == {"supervisor", "data_specialist", "document_specialist"}
        and span_counts["supervisor"] == 200
    )


def test_data_subquestions_share_a_single_join(spark, workspace, tmp_path, monkeypatch):
    scanned_files = []
    original_run = data_questions._run

    def spy_run(*args):
        result_df = original_run(*args)
        scanned_files.extend(result_df.inputFiles())
        return result_df

    monkeypatch.setattr(data_questions, "_run", spy_run)
    combinations = [
        (dimension, measure)
        for dimension in ("brand", "channel", "tier")
        for measure in ("orders", "revenue")
    ]
    texts = [
        f"Rank every {dimension} by {measure}, and explain the ladder rule."
        for dimension, measure in combinations
    ]
    texts.append("Rank every product by units, and explain the ladder rule.")
    questions = [
        (question_id, text, None, None)
        for question_id, text in enumerate(texts + ["Units by store", "Units by tier"])
    ]
    source = write_tables(tmp_path, **EDGE_CASE_TABLES | {"eval_questions": questions})
    responses = collect_dicts(
        supervisor.run_agent_on_questions(spark, source, workspace)
    )
    assert len(responses) == len(questions) and all(
        "SQL tool" in row["response_text"] for row in responses
    )
    assert scanned_files and not any(
        "order_items.parquet" in path for path in scanned_files
    )


def test_supervisor_prefers_trained_router(spark, odd, workspace, tmp_path):
    direct_only_source = write_tables(
        tmp_path, agent_traces=[make_trace(1, 0, route_label="direct")]
    )
    classifiers.train_question_router(spark, direct_only_source, workspace)
    responses_df = supervisor.run_agent_on_questions(spark, odd, workspace).select(
        "route", "response_text"
    )
    assert (
        collect_sorted_tuples(responses_df)
        == [("direct", supervisor.DIRECT_ANSWER)] * 6
    )


def test_batch_agent_handles_empty_tables(spark, empty):
    assert supervisor.run_agent_on_questions(spark, empty).isEmpty()


def test_retrieval_is_stale_only_between_chunk_delete_and_reinsert(spark, tmp_path):
    changes = [
        change("a", 1, "insert", "x"),
        change("a", 5, "delete", "x"),
        change("a", 9, "insert", "x"),
    ]
    retrieval_traces = [
        make_trace(day, day, spans=[span(1, None, "RETRIEVER", chunk_ids=["a", "a"])])
        for day in (4, 5, 8, 9)
    ]
    stale_df = traces.stale_retrievals(
        spark,
        write_tables(tmp_path, chunk_changes=changes, agent_traces=retrieval_traces),
    )
    assert collect_sorted_tuples(stale_df) == [
        (5, "a", at(5), "a.pdf", at(5)),
        (8, "a", at(8), "a.pdf", at(5)),
    ]


def test_tool_call_is_orphaned_without_later_output_in_same_session(spark, tmp_path):
    call = "function_call"
    output = "function_call_output"
    steps = [
        (1, call, "done"),
        (1, output, "done"),
        (1, output, "late"),
        (1, call, "late"),
        (2, output, "late"),
    ]
    items = [
        (
            item_id,
            session_id,
            at(item_id),
            json.dumps({"type": item_type, "call_id": call_id}),
        )
        for item_id, (session_id, item_type, call_id) in enumerate(steps)
    ]
    orphans_df = history.orphan_tool_calls(
        spark, write_tables(tmp_path, chat_items=items)
    )
    assert collect_sorted_tuples(orphans_df.select("item_id", "reason")) == [
        (3, "no_output")
    ]


def test_step_latency_p95_uses_nearest_rank(spark, tmp_path):
    steps = [
        span(ms, None, "TOOL", duration_ms=ms, failed=ms > 18) for ms in range(1, 21)
    ] + [span(0, None, "TOOL")]
    source = write_tables(tmp_path, agent_traces=[make_trace(1, 0, spans=steps)] * 2)
    assert collect_sorted_tuples(traces.step_latency_profile(spark, source)) == [
        ("supervisor", "TOOL", "step", 21, 2, 10.5, 19, 20)
    ]
