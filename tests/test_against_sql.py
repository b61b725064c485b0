"""Every job whose result SQL can state, compared with DuckDB on sample, awkward, random and empty tables."""

from functools import partial

import pytest

from storelens.operators.frames import run_concurrently
from storelens.plans.assistant import (
    evaluation,
    evaluation_sql,
    history,
    history_sql,
    traces,
    traces_sql,
)
from storelens.plans.documents import (
    chunking,
    chunking_sql,
    parsing,
    parsing_sql,
    uploads,
    uploads_sql,
)
from storelens.plans.retail import (
    audits,
    audits_sql,
    metrics,
    metrics_sql,
    profiles,
    profiles_sql,
    sales,
    sales_sql,
    stock,
    stock_sql,
)
from storelens.plans.search import (
    exact,
    exact_sql,
    feed,
    feed_sql,
    indexing,
    indexing_sql,
    inverted,
)
from storelens.streaming import (
    commerce,
    commerce_sql,
    monitoring,
    monitoring_sql,
    retrieval,
    retrieval_sql,
)
from tests.odd_rows import EDGE_CASE_TABLES, generate_fuzzed_table
from tests.support import assert_matches_sql, get_physical_plan, write_tables

REFERENCE_SQL = {
    audits.table_row_counts: audits_sql.TABLE_ROW_COUNTS,
    audits.null_audit: audits_sql.NULL_AUDIT,
    audits.duplicate_key_report: audits_sql.DUPLICATE_KEY_REPORT,
    audits.orphan_key_report: audits_sql.ORPHAN_KEY_REPORT,
    audits.business_rule_report: audits_sql.BUSINESS_RULE_REPORT,
    metrics.named_measure_query: metrics_sql.NAMED_MEASURE_QUERY,
    metrics.order_lines_wide: metrics_sql.ORDER_LINES_WIDE,
    metrics.column_synonym_profile: metrics_sql.COLUMN_SYNONYM_PROFILE,
    metrics.sql_function_tool: metrics_sql.GROSS_AMOUNTS,
    profiles.customers_by_tier_and_channel: profiles_sql.CUSTOMERS_BY_TIER_AND_CHANNEL,
    profiles.product_category_summary: profiles_sql.PRODUCT_CATEGORY_SUMMARY,
    profiles.brand_ratings: profiles_sql.BRAND_RATINGS,
    profiles.stores_by_type_and_state: profiles_sql.STORES_BY_TYPE_AND_STATE,
    profiles.orders_by_channel_and_payment: profiles_sql.ORDERS_BY_CHANNEL_AND_PAYMENT,
    profiles.lines_by_category: profiles_sql.LINES_BY_CATEGORY,
    profiles.inventory_by_store_type: profiles_sql.INVENTORY_BY_STORE_TYPE,
    sales.revenue_by_category: sales_sql.REVENUE_BY_CATEGORY,
    sales.top_brands_by_revenue: sales_sql.TOP_BRANDS_BY_REVENUE,
    sales.top_products_by_revenue: sales_sql.TOP_PRODUCTS_BY_REVENUE,
    sales.organic_revenue_share: sales_sql.ORGANIC_REVENUE_SHARE,
    sales.order_count: sales_sql.ORDER_COUNT,
    sales.monthly_revenue: sales_sql.MONTHLY_REVENUE,
    sales.monthly_revenue_for_year: sales_sql.MONTHLY_REVENUE_FOR_YEAR,
    sales.revenue_by_channel: sales_sql.REVENUE_BY_CHANNEL,
    sales.top_customers_by_spend: sales_sql.TOP_CUSTOMERS_BY_SPEND,
    sales.order_value_by_tier: sales_sql.ORDER_VALUE_BY_TIER,
    sales.spending_by_tier: sales_sql.SPENDING_BY_TIER,
    sales.basket_size_by_channel_and_tier: sales_sql.BASKET_SIZE_BY_CHANNEL_AND_TIER,
    sales.top_store_by_order_value: sales_sql.TOP_STORE_BY_ORDER_VALUE,
    sales.revenue_by_state: sales_sql.REVENUE_BY_STATE,
    sales.category_popularity_by_channel: sales_sql.CATEGORY_POPULARITY_BY_CHANNEL,
    sales.order_total_reconciliation: sales_sql.ORDER_TOTAL_RECONCILIATION,
    stock.reorder_list: stock_sql.REORDER_LIST,
    stock.stores_by_reorder_count: stock_sql.STORES_BY_REORDER_COUNT,
    stock.reorder_days_of_cover: stock_sql.REORDER_DAYS_OF_COVER,
    stock.store_assortment_coverage: stock_sql.STORE_ASSORTMENT_COVERAGE,
    chunking.chunk_parsed_documents: chunking_sql.CHUNK_PARSED_DOCUMENTS,
    chunking.parse_and_chunk_files: chunking_sql.PARSE_AND_CHUNK_FILES,
    chunking.explode_prepared_chunks: chunking_sql.EXPLODE_PREPARED_CHUNKS,
    chunking.chunk_table_readiness: chunking_sql.CHUNK_TABLE_READINESS,
    parsing.parse_pdf_files: parsing_sql.PARSE_PDF_FILES,
    parsing.parse_status_report: parsing_sql.PARSE_STATUS_REPORT,
    uploads.upload_pdf_files: uploads_sql.UPLOADED_PDF_LISTING,
    uploads.file_listing_by_extension: uploads_sql.FILE_LISTING_BY_EXTENSION,
    exact.vector_search_exact: exact_sql.VECTOR_SEARCH_EXACT,
    exact.text_search: exact_sql.TEXT_SEARCH,
    inverted.search_inverted_index: exact_sql.TEXT_SEARCH,
    exact.search_with_fallback: exact_sql.SEARCH_WITH_FALLBACK,
    exact.format_search_hits: exact_sql.FORMAT_SEARCH_HITS,
    exact.retrieval_fact_recall: exact_sql.RETRIEVAL_FACT_RECALL,
    feed.chunk_version_diff: feed_sql.CHUNK_VERSION_DIFF,
    feed.chunks_per_source: feed_sql.CHUNKS_PER_SOURCE,
    feed.preview_chunks: feed_sql.PREVIEW_CHUNKS,
    indexing.build_vector_index: indexing_sql.BUILD_VECTOR_INDEX,
    indexing.query_vector_index: indexing_sql.QUERY_VECTOR_INDEX,
    indexing.index_parsed_documents: indexing_sql.INDEX_PARSED_DOCUMENTS,
    indexing.merge_chunk_changes: indexing_sql.MERGE_CHUNK_CHANGES,
    indexing.expire_index_versions: indexing_sql.RETAINED_INDEX_VERSIONS,
    indexing.files_to_search_results: indexing_sql.FILES_TO_SEARCH_RESULTS,
    evaluation.evaluate_agent: evaluation_sql.EVALUATE_AGENT,
    evaluation.evaluation_summary: evaluation_sql.EVALUATION_SUMMARY,
    evaluation.latency_scores: evaluation_sql.LATENCY_SCORES,
    evaluation.deployment_regressions: evaluation_sql.DEPLOYMENT_REGRESSIONS,
    history.normalize_history: history_sql.NORMALIZE_HISTORY,
    history.final_answers: history_sql.FINAL_ANSWERS,
    history.session_stats: history_sql.SESSION_STATS,
    history.orphan_tool_calls: history_sql.ORPHAN_TOOL_CALLS,
    traces.step_latency_profile: traces_sql.STEP_LATENCY_PROFILE,
    traces.daily_token_usage: traces_sql.DAILY_TOKEN_USAGE,
    traces.stale_retrievals: traces_sql.STALE_RETRIEVALS,
    traces.specialist_cost_attribution: traces_sql.SPECIALIST_COST_ATTRIBUTION,
    commerce.monthly_revenue_stream: commerce_sql.MONTHLY_REVENUE_STREAM,
    commerce.inventory_upsert_stream: commerce_sql.INVENTORY_UPSERT_STREAM,
    monitoring.latency_monitor_stream: monitoring_sql.LATENCY_MONITOR_STREAM,
    monitoring.session_activity_stream: monitoring_sql.SESSION_ACTIVITY_STREAM,
    retrieval.ingest_files_stream: retrieval_sql.INGEST_FILES_STREAM,
    retrieval.sync_vector_index_stream: retrieval_sql.SYNC_VECTOR_INDEX_STREAM,
    retrieval.sync_and_search_text: exact_sql.TEXT_SEARCH,
}


@pytest.fixture(scope="module")
def never_broadcasting(spark):
    """A session in which small tables take the paths that large ones take."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def scrambled(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("scrambled"),
        **{name: generate_fuzzed_table(name, 1) for name in EDGE_CASE_TABLES}
    )


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_result_equals_sql(
    spark, never_broadcasting, job, sample, odd, empty, tiny, scrambled
):
    def check(session, source):
        result = job(session, source)
        plan = get_physical_plan(result)
        assert not any(
            node in plan
            for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        )
        assert_matches_sql(result, source, REFERENCE_SQL[job])

    cases = [
        (spark, sample),
        (spark, odd),
        (spark, empty),
        (never_broadcasting, tiny),
        (never_broadcasting, scrambled),
    ]
    run_concurrently(spark, [partial(check, *case) for case in cases])
