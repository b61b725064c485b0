"""Latency, cost and retrieval reports built from request traces.

Traces may be delivered more than once. Each job projects the fields it needs first, then deduplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, inline, percentile_approx

from storelens.functions.times import utc_date, utc_month
from storelens.operators.joins import balanced_join
from storelens.operators.running import assign_range_slices, with_running_max
from storelens.plans.search.feed import IS_DELETE
from storelens.sources.tables import Source, read_table

# Maximum rank error of an approximate percentile, in rows per thousand.
_RANK_ERROR_PER_MILLE = 1


def step_latency_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute run and failure counts, plus mean, exact p95 and max latency, per model, tool and retrieval step.

    The percentile is computed from a histogram, so each window partition holds one row per distinct millisecond
    value regardless of how often the step ran.
    """
    step_keys = ["deployment", "span_type", "span_name"]
    partition_clause = f"PARTITION BY {', '.join(step_keys)}"
    return (
        _distinct_spans(
            spark, source, "span_type", "span_name", "duration_ms", "failed"
        )
        .select("deployment", inline("spans"))
        .groupBy(*step_keys, "duration_ms")
        .agg(
            expr("count(*) AS spans"),
            expr("count(duration_ms) AS timed"),
            expr("count_if(failed) AS failed"),
        )
        .selectExpr(
            "*",
            f"sum(timed) OVER ({partition_clause} ORDER BY duration_ms) AS no_slower",
            f"sum(timed) OVER ({partition_clause}) AS all_timed",
        )
        .groupBy(step_keys)
        .agg(
            expr("sum(spans) AS span_count"),
            expr("sum(failed) AS failed_count"),
            expr("try_divide(sum(double(duration_ms) * timed), sum(timed)) AS avg_ms"),
            expr(
                "min(duration_ms) FILTER (WHERE 100 * no_slower >= 95 * all_timed) AS p95_ms"
            ),
            expr("max(duration_ms) AS max_ms"),
        )
    )


def latency_percentiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly latency percentiles per deployment using bounded-size quantile sketches."""
    percentiles = percentile_approx(
        "duration_ms", [0.5, 0.9, 0.99], 1000 // _RANK_ERROR_PER_MILLE
    )
    return (
        read_table(spark, source, "agent_traces")
        .filter("duration_ms IS NOT NULL")
        .select(
            "trace_id",
            "deployment",
            utc_month("request_time").alias("request_month"),
            "duration_ms",
        )
        .distinct()
        .groupBy("deployment", "request_month")
        .agg(count("*").alias("request_count"), percentiles.alias("p"))
        .selectExpr(
            "* EXCEPT (p)", "p[0] AS p50_ms", "p[1] AS p90_ms", "p[2] AS p99_ms"
        )
    )


def daily_token_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate model calls and tokens by UTC day and deployment, with a running token total per deployment."""
    metric_cols = ("model_calls", "input_tokens", "output_tokens")
    llm_calls = "filter(arrays_zip(spans.span_type, spans.input_tokens, spans.output_tokens), s -> s.span_type = 'LLM')"
    return (
        read_table(spark, source, "agent_traces")
        .select(
            "trace_id",
            utc_date("request_time").alias("usage_date"),
            "deployment",
            expr(f"{llm_calls} AS calls"),
        )
        .selectExpr(
            "* EXCEPT (calls)",
            "array_size(calls) AS model_calls",
            *(
                f"aggregate(calls, 0L, (total, c) -> total + coalesce(c.{name}, 0)) AS {name}"
                for name in metric_cols[1:]
            ),
        )
        .distinct()
        .groupBy("usage_date", "deployment")
        .agg(
            count("*").alias("request_count"),
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_cols),
        )
        .selectExpr(
            "*",
            "(input_tokens + output_tokens) / request_count AS tokens_per_request",
            "sum(input_tokens + output_tokens) OVER (PARTITION BY deployment ORDER BY usage_date) AS running_tokens",
        )
    )


def stale_retrievals(spark: SparkSession, source: Source) -> DataFrame:
    """Find retrievals that returned an already deleted chunk because of index lag.

    This is an as-of join. Changes and retrievals are unioned into one timeline per chunk, so the cost for a hot,
    frequently updated chunk is the sum of its changes and retrievals rather than their product.
    """
    change_feed = read_table(spark, source, "chunk_changes")
    changes = change_feed.selectExpr(
        "chunk_id",
        "committed_at AS moment",
        f"struct(commit_version, {IS_DELETE} AS deleted, source_file, committed_at) AS change",
    )
    retrieved_ids = "array_distinct(flatten(array_compact(spans.chunk_ids)))"
    retrievals = read_table(spark, source, "agent_traces").selectExpr(
        f"explode({retrieved_ids}) AS chunk_id", "request_time AS moment", "trace_id"
    )
    deleted_ids = change_feed.filter(IS_DELETE).select("chunk_id").distinct()
    events = changes.unionByName(retrievals, allowMissingColumns=True)
    # Changes have a null trace_id, so they sort before retrievals with the same timestamp.
    order_cols = ["moment", "trace_id"]
    timeline = assign_range_slices(
        balanced_join(events, deleted_ids, ["chunk_id"]).distinct(),
        ["chunk_id", *order_cols],
    )
    return (
        with_running_max(timeline, "state", "change", ["chunk_id"], order_cols)
        .filter("trace_id IS NOT NULL AND state.deleted")
        .selectExpr(
            "trace_id",
            "chunk_id",
            "moment AS request_time",
            "state.source_file",
            "state.committed_at AS deleted_at",
        )
    )


def specialist_cost_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate spans, tool calls and tokens per agent, attributing each span to the nearest agent at or above it.

    Uses pointer jumping: every span points to its parent, and an agent span to itself. Each iteration replaces a
    pointer with its target's pointer, so a trace of any depth is resolved within its row in O(log n) iterations.
    A span whose parent chain is broken or cyclic is not attributed to any agent.
    """
    parent_pointers = """transform(spans, (span, i) -> if(span.span_type = 'AGENT',
                   named_struct('target', i, 'hops', 0),
                   named_struct('target', int(array_position(ids, span.parent_span_id)) - 1, 'hops', 1)))"""
    resolved_pointers = f"""aggregate(sequence(0, int(log2(size(ids)))), {parent_pointers}, (links, step) -> transform(links, link ->
                       named_struct('target', get(links, link.target).target,
                                    'hops', link.hops + get(links, link.target).hops)))"""
    attributed_spans = f"""zip_with(spans, {resolved_pointers}, (span, link) ->
                    named_struct('span', span, 'owner', get(spans, link.target), 'hops', link.hops))"""
    fields = (
        "span_id",
        "parent_span_id",
        "span_name",
        "span_type",
        "input_tokens",
        "output_tokens",
    )
    return (
        _distinct_spans(spark, source, *fields)
        .selectExpr("*", "transform(spans, span -> span.span_id) AS ids")
        .selectExpr("deployment", f"inline({attributed_spans})")
        .groupBy(
            "deployment",
            expr("if(owner.span_type = 'AGENT', owner.span_name, NULL) AS agent_name"),
        )
        .agg(
            expr("count(*) AS span_count"),
            expr("count_if(span.span_type = 'TOOL') AS tool_calls"),
            expr(
                "sum(coalesce(span.input_tokens, 0L) + coalesce(span.output_tokens, 0L)) AS total_tokens"
            ),
            expr("max(hops) FILTER (WHERE owner.span_type = 'AGENT') AS max_hops"),
        )
    )


def _distinct_spans(spark: SparkSession, source: Source, *fields: str) -> DataFrame:
    """Return deduplicated traces with their non-null spans projected to the given fields."""
    struct_args = ", ".join(f"'{field}', span.{field}" for field in fields)
    spans_expr = (
        f"transform(array_compact(spans), span -> named_struct({struct_args})) AS spans"
    )
    return (
        read_table(spark, source, "agent_traces")
        .selectExpr("trace_id", "deployment", spans_expr)
        .distinct()
    )
