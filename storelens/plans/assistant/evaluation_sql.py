"""DuckDB reference queries used to cross-check the Spark evaluation jobs."""

from storelens.plans.assistant.traces_sql import TRACES
from storelens.plans.search.exact_sql import EXPECTED_FACTS_EXPR

_SCORES = f"""(
    SELECT trace_id, question_id, deployment, trace_state,
           len([fact FOR fact IN facts IF contains(response, fact)]) / nullif(len(facts), 0) AS fact_coverage,
           regexp_matches(response, 'sql tool|document search|[.]pdf') AS cites_source,
           duration_ms <= 15000 AS latency_ok
    FROM (SELECT *, lower(coalesce(response_text, '')) AS response FROM {TRACES})
    JOIN (SELECT question_id, {EXPECTED_FACTS_EXPR} AS facts FROM eval_questions) USING (question_id)
)"""

EVALUATE_AGENT = f"""
SELECT * EXCLUDE (trace_state),
       '[' || concat_ws(',', '{{"name":"fact_coverage","value":' || fact_coverage || '}}',
                             '{{"name":"cites_source","value":' || cites_source || '}}',
                             '{{"name":"latency_ok","value":' || latency_ok || '}}') || ']' AS assessments
FROM {_SCORES}
"""

EVALUATION_SUMMARY = f"""
SELECT deployment, scorer, count(score) AS scored_runs, avg(score) AS mean_score, avg((score = 1)::INT) AS pass_rate
FROM (
    SELECT deployment, unnest(['fact_coverage', 'citation', 'latency']) AS scorer,
           unnest([fact_coverage, cites_source::DOUBLE, latency_ok::DOUBLE]) AS score
    FROM {_SCORES}
) GROUP BY deployment, scorer
"""

LATENCY_SCORES = f"""
SELECT trace_id, duration_ms, duration_ms <= 15000 AS passed,
       'Latency ' || round(duration_ms * 0.001, 1) || if(passed, 's within', 's exceeds') || ' 15s threshold'
           AS rationale
FROM {TRACES}
"""

DEPLOYMENT_REGRESSIONS = f"""
SELECT question_id, count(*) FILTER (deployment = 'tool_calling') AS baseline_runs,
       count(*) FILTER (deployment = 'supervisor') AS candidate_runs,
       avg(passed) FILTER (deployment = 'tool_calling') AS baseline_pass_rate,
       avg(passed) FILTER (deployment = 'supervisor') AS candidate_pass_rate,
       candidate_pass_rate < baseline_pass_rate AS regressed
FROM eval_questions LEFT JOIN (
    SELECT *, if(trace_state = 'OK' AND latency_ok AND (fact_coverage IS NULL OR fact_coverage = 1), 1, 0) AS passed
    FROM {_SCORES}
) USING (question_id)
GROUP BY question_id
"""
