"""Tests for the reports: named metrics, rounding, sort order, approximate counts, and query plans."""

import re

import pytest

from storelens.functions.money import rounded_mean, rounded_sum
from storelens.operators.frames import create_local_df
from storelens.plans.retail import profiles, sales, sales_sql, stock
from storelens.plans.retail.metrics import column_synonym_profile, metric
from storelens.plans.search.feed import chunks_per_source
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)


@pytest.mark.parametrize(
    ("values", "mean", "total"),
    [
        ([1.00, 1.01], 1.01, 2.01),
        ([-1.00, -1.01], -1.01, -2.01),
        ([2.675, None], 2.68, 2.68),
        ([0.0049999], 0.0, 0.0),
        ([0.00250005, 0.00249995], 0.0, 0.01),
        ([123456789012.34, 0.01], 61728394506.18, 123456789012.35),
        ([None], None, None),
    ],
)
def test_rounds_half_up_on_decimal_value(spark, values, mean, total):
    amounts = create_local_df(spark, [(value,) for value in values], "amount double")
    assert tuple(
        amounts.agg(rounded_mean("amount", 2), rounded_sum("amount", 2)).first()
    ) == (mean, total)


def test_top_customers_breaks_ties_by_id_and_sorts_null_spend_last(spark, odd):
    ranked = [
        (row["customer_id"], row["lifetime_spend"])
        for row in collect_dicts(sales.top_customers_by_spend(spark, odd))
    ]
    assert ranked == [(1, 20), (2, 20), (3, 20), (4, None)]


def test_top_five_products_are_prefix_of_top_ten(spark, sample):
    assert collect_dicts(
        sales.top_products_by_revenue(spark, sample, k=5)
    ) == collect_dicts(sales.top_products_by_revenue(spark, sample).limit(5))


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (profiles.brand_ratings, "-avg_rating"),
        (profiles.customers_by_tier_and_channel, "loyalty_tier preferred_channel"),
        (profiles.inventory_by_store_type, "-sku_count"),
        (profiles.lines_by_category, "-items_sold"),
        (profiles.orders_by_channel_and_payment, "channel -order_count"),
        (profiles.product_category_summary, "-product_count"),
        (profiles.stores_by_type_and_state, "store_type -store_count"),
        (sales.monthly_revenue, "order_month"),
        (sales.monthly_revenue_for_year, "order_month"),
        (sales.order_value_by_tier, "-avg_order_value"),
        (sales.revenue_by_category, "-total_revenue"),
        (sales.revenue_by_channel, "-total_revenue"),
        (chunks_per_source, "source_file"),
    ],
)
def test_report_has_expected_sort_order(spark, sample, report, order):
    def get_sort_key(row, column):
        """Return a sort key that puts nulls first when ascending and last when descending."""
        value = row[column.lstrip("-")]
        return (
            (value is None, -(value or 0))
            if column.startswith("-")
            else (value is not None, value)
        )

    sort_keys = [
        [get_sort_key(row, column) for column in order.split()]
        for row in collect_dicts(report(spark, sample))
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_order_reconciliation_reports_each_mismatch_type(spark, tmp_path):
    orders = [
        {"order_id": order_id, "total_amount": total}
        for order_id, total in enumerate([18.01, 18.02, None, 5.0])
    ]
    items = [
        (item_id, order_id, 1, 2, 10.0, 0.1)
        for item_id, order_id in enumerate([0, 1, 2, 9])
    ]
    mismatches_df = sales.order_total_reconciliation(
        spark, write_tables(tmp_path, retail_orders=orders, order_items=items)
    )
    assert collect_sorted_tuples(mismatches_df) == [
        (1, 1, 18, 18.02, 0.02, "differs"),
        (2, 1, 18, None, None, "unknown"),
        (3, 0, None, 5, None, "no_lines"),
        (9, 1, 18, None, None, "no_order"),
    ]


def test_reorder_list_is_sorted_by_store_name_and_category(spark, sample):
    sort_keys = [
        (row["store_name"] or "", row["category"] or "")
        for row in collect_dicts(stock.reorder_list(spark, sample))
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("measure", "by", "where", "sql"),
    [
        ("NET  revenue", [], [], "SELECT sum(revenue) FROM {lines}"),
        (
            "units",
            ["brand", "tier", "store state"],
            ["in store orders"],
            """SELECT brand, loyalty_tier, stores.state, sum(quantity)::DOUBLE FROM {lines}
               JOIN products USING (product_id) JOIN retail_orders USING (order_id) JOIN stores USING (store_id)
               JOIN retail_customers USING (customer_id) WHERE channel = 'in-store' GROUP BY ALL""",
        ),
        (
            "sales",
            ["customer_id", "tier"],
            [],
            """SELECT customer_id, loyalty_tier, sum(revenue) FROM {lines}
               JOIN retail_orders USING (order_id) JOIN retail_customers USING (customer_id) GROUP BY ALL""",
        ),
        (
            "order value",
            ["category"],
            ["online"],
            """SELECT category, sum(revenue) / count(DISTINCT order_id) FROM {lines} JOIN products USING (product_id)
               JOIN retail_orders USING (order_id) WHERE channel = 'online' GROUP BY ALL""",
        ),
        (
            "stock",
            ["store format", "category"],
            [],
            """SELECT store_type, category, sum(quantity_on_hand)::DOUBLE
               FROM inventory JOIN stores USING (store_id) JOIN products USING (product_id) GROUP BY ALL""",
        ),
    ],
)
def test_metric_resolved_by_name_matches_sql(spark, tiny, measure, by, where, sql):
    assert_same_rows(
        metric(spark, tiny, measure, by, where),
        collect_sorted_tuples(
            run_duckdb_query(tiny, sql.format(lines=sales_sql.LINES))
        ),
    )


@pytest.mark.parametrize(
    ("measure", "by", "complaint"),
    [
        ("margin", [], "Unknown name"),
        ("sales", ["state"], "ambiguous"),
        ("stock", ["tier"], "does not describe"),
    ],
)
def test_metric_rejects_unknown_ambiguous_and_unrelated_names(
    spark, tiny, measure, by, complaint
):
    with pytest.raises(LookupError, match=complaint):
        metric(spark, tiny, measure, by)


def test_rejects_unknown_column_synonym(spark, tiny):
    with pytest.raises(LookupError, match="Unknown name"):
        column_synonym_profile(spark, tiny, ["shelf space"])


def test_metric_reads_only_required_tables_and_columns(spark, tiny):
    assert sorted(
        re.findall(
            r"ReadSchema: struct<(.*)>",
            get_physical_plan(metric(spark, tiny, "units", ["brand"])),
        )
    ) == [
        "product_id:bigint,brand:string",
        "product_id:bigint,quantity:int",
    ]


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (sales.monthly_revenue_for_year, "GreaterThanOrEqual(order_date,2024-01-01)"),
        (sales.top_store_by_order_value, "EqualTo(channel,in-store)"),
        (stock.reorder_days_of_cover, "GreaterThanOrEqual(order_id,"),
        (stock.reorder_list, "EqualTo(needs_reorder,true)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, tiny, job, pushed):
    assert any(
        pushed in line
        for line in get_physical_plan(job(spark, tiny)).splitlines()
        if "PushedFilters" in line
    )


def test_approx_distinct_counts_are_within_five_percent(spark, any_source):
    approx_rows = collect_sorted_tuples(sales.distinct_buyers_approx(spark, any_source))
    exact_rows = collect_sorted_tuples(
        run_duckdb_query(any_source, sales_sql.EXACT_DISTINCT_BUYERS)
    )
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)
