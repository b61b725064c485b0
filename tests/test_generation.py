"""Tests for the data generators: value constraints, distributions, keys, and determinism across partitionings."""

import math
from dataclasses import replace
from datetime import date

import pytest

from storelens.operators.frames import create_local_df
from storelens.plans.retail import audits, generation, sales, synthetic
from storelens.settings import Settings
from storelens.sources.schemas import RETAIL_TABLES
from storelens.sources.tables import read_checked, read_table
from tests.support import collect_dicts, collect_sorted_tuples


def assert_share(mask, expected):
    assert abs(mask.mean() - expected) <= 5 * math.sqrt(
        expected * (1 - expected) / len(mask)
    )


def assert_shares(values, expected):
    assert set(values) == set(expected)
    for value, share in expected.items():
        assert_share(values == value, share)


def assert_uniform(values, cardinality):
    assert values.nunique() == cardinality
    assert_shares(values, dict.fromkeys(values.unique(), 1 / cardinality))


def test_customers_match_expected_distributions(spark):
    pdf = synthetic.customers(spark, 40_000).toPandas()
    assert sorted(pdf.customer_id) == list(range(1, 40_001))
    assert not pdf.isna().any(axis=None)
    assert_shares(
        pdf.loyalty_tier, {"Bronze": 0.4, "Silver": 0.3, "Gold": 0.2, "Platinum": 0.1}
    )
    for column, cardinality in {
        "first_name": 48,
        "last_name": 30,
        "preferred_channel": 2,
        "skin_type": 5,
    }.items():
        assert_uniform(pdf[column], cardinality)
    assert_uniform(pdf.state, 10)
    assert_uniform(pdf.state + pdf.city, 50)
    assert_share(
        (pdf.loyalty_tier == "Gold") & (pdf.preferred_channel == "online"), 0.1
    )
    local_part = (
        pdf.first_name + "." + pdf.last_name
    ).str.lower() + pdf.customer_id.astype(str)
    assert (pdf.email == local_part + "@velloria.example").all()
    assert (pdf.signup_date.min(), pdf.signup_date.max()) == (
        date(2019, 1, 1),
        date(2024, 12, 31),
    )


def test_products_cycle_through_taxonomy(spark):
    pdf = synthetic.products(spark, 134 * 150).toPandas().sort_values("product_id")
    first_cycle = pdf.head(134)
    assert list(pdf.product_name) == list(first_cycle.product_name) * 150
    assert (first_cycle.product_name.nunique(), first_cycle.subcategory.nunique()) == (
        134,
        31,
    )
    assert (pdf.groupby("subcategory").category.nunique() == 1).all()
    categories = {
        "Skincare": (33, 8.99, 68),
        "Haircare": (22, 7.99, 48),
        "Makeup": (32, 5.99, 55),
        "Nails": (16, 3.99, 24),
        "Fragrance": (14, 12.99, 95),
        "Tools & Accessories": (17, 4.99, 75),
    }
    assert list(first_cycle.category) == [
        name for name, (count, _, _) in categories.items() for _ in range(count)
    ]
    for name, (_, min_price, max_price) in categories.items():
        prices = pdf.unit_price[pdf.category == name]
        assert (
            prices.between(min_price, max_price).all()
            and (prices == prices.round(2)).all()
        )
        assert_share(prices < (min_price + max_price) / 2, 0.5)
    assert_uniform(pdf.brand, 30)
    assert_share(pdf.is_organic, 0.25)
    assert set(pdf.rating) == {tenths / 10 for tenths in range(25, 51)}


def test_stores_cycle_through_locations(spark):
    pdf = synthetic.stores(spark, 5_000).toPandas().sort_values("store_id")
    locations = list(zip(pdf.city, pdf.state, pdf.zip_code))
    assert len(set(locations)) == 50 and locations == locations[:50] * 100
    assert pdf.zip_code.str.fullmatch(r"\d{5}").all()
    assert (pdf.store_name == "Velloria " + pdf.city).all()
    assert_shares(pdf.store_type, {"Flagship": 0.1, "Standard": 0.6, "Express": 0.3})
    for store_type, area_range in {
        "Flagship": (8000, 15000),
        "Standard": (3000, 7000),
        "Express": (800, 2500),
    }.items():
        assert (
            pdf.square_footage[pdf.store_type == store_type].between(*area_range).all()
        )
    assert pdf.opening_date.between(date(2010, 1, 1), date(2024, 6, 30)).all()
    assert_uniform(pdf.manager_name, 100)


def test_orders_match_expected_distributions(spark):
    pdf = synthetic.orders(spark, 60_000, 40, 7).toPandas()
    assert_shares(pdf.channel, {"in-store": 0.6, "online": 0.4})
    assert (pdf.store_id.isna() == (pdf.channel == "online")).all()
    assert set(pdf.customer_id) == set(range(1, 41)) and set(
        pdf.store_id.dropna()
    ) == set(range(1, 8))
    assert_uniform(pdf.order_date, 731)
    assert pdf.order_date.max() == date(2024, 12, 31)
    payment_shares = {
        "Credit Card": 0.4,
        "Debit Card": 0.25,
        "Digital Wallet": 0.15,
        "Gift Card": 0.12,
        "Cash": 0.08,
    }
    assert_shares(pdf.payment_method, payment_shares)
    assert pdf.total_amount.between(5, 500).all()
    assert_share(pdf.total_amount < math.exp(3.5), 0.5)
    assert_share(pdf.total_amount < math.exp(3.5 + 0.7), 0.8413)
    assert_share(pdf.discount_amount == 0, 0.7)
    discounted = pdf[pdf.discount_amount > 0]
    min_discount = 0.05 * discounted.total_amount - 0.006
    max_discount = 0.25 * discounted.total_amount + 0.006
    assert discounted.discount_amount.between(min_discount, max_discount).all()


def test_seasonal_weight_increases_order_volume(spark):
    order_dates = (
        synthetic.orders(spark, 30_000, 1, 1, season={12: 3}).toPandas().order_date
    )
    assert order_dates.nunique() == 731
    assert_share(order_dates.map(lambda day: day.month == 12), 3 * 62 / (731 + 2 * 62))


def test_orders_require_at_least_one_customer(spark):
    with pytest.raises(ValueError, match="at least one customer"):
        synthetic.orders(spark, 1, 0, 1)


def test_order_items_sample_products_with_id_gaps_and_null_prices(spark, odd):
    products = read_table(spark, odd, "products")
    pdf = synthetic.order_items(
        spark.range(-5, 19_995).toDF("order_id"), products
    ).toPandas()
    assert pdf.order_item_id.is_unique and pdf.order_id.nunique() == 20_000
    assert_shares(pdf.groupby("order_id").size(), dict.fromkeys(range(1, 7), 1 / 6))
    prices = dict(products.select("product_id", "unit_price").collect())
    assert_shares(pdf.product_id, dict.fromkeys(prices, 1 / len(prices)))
    assert pdf.unit_price.equals(pdf.product_id.map(prices))
    assert_shares(pdf.quantity, {1: 0.6, 2: 0.32, 3: 0.07467, 4: 0.00267, 5: 0.00267})
    assert_share(pdf.discount_pct == 0, 0.8)
    assert set(pdf.discount_pct) == {0, *(percent / 100 for percent in range(5, 31))}


def test_order_item_ids_are_unique_for_extreme_order_ids(spark, odd):
    orders = create_local_df(
        spark, [(2**63 - 1,), (-(2**63),), (0,)], "order_id bigint"
    )
    pdf = synthetic.order_items(orders, read_table(spark, odd, "products")).toPandas()
    assert pdf.order_item_id.is_unique and pdf.order_id.nunique() == 3


def test_inventory_depends_on_store_type(spark):
    store_rows = [(1, "Flagship"), (2, "Standard"), (3, "flagship"), (4, None)]
    stores = spark.createDataFrame(store_rows, "store_id bigint, store_type string")
    products = spark.range(8_000).toDF("product_id")
    pdf = synthetic.inventory(stores, products).toPandas()
    assert not pdf.duplicated(["store_id", "product_id"]).any()
    for store_id, (share, min_qty, max_qty) in {
        1: (0.9, 10, 159),
        2: (0.7, 5, 104),
        3: (0.4, 2, 41),
        4: (0.4, 2, 41),
    }.items():
        stock = pdf[pdf.store_id == store_id]
        assert abs(len(stock) - 8_000 * share) <= 5 * math.sqrt(
            8_000 * share * (1 - share)
        )
        assert set(stock.quantity_on_hand) == set(range(min_qty, max_qty + 1))
        assert stock.reorder_point.between(
            math.floor(0.10 * max_qty), 0.25 * max_qty
        ).all()
    assert (pdf.last_restocked_date.min(), pdf.last_restocked_date.max()) == (
        date(2024, 10, 3),
        date(2024, 12, 31),
    )
    assert (
        pdf.needs_reorder.any()
        and (pdf.needs_reorder == (pdf.quantity_on_hand <= pdf.reorder_point)).all()
    )
    assert (
        synthetic.inventory(stores, products, reorder_basis="quantity_on_hand")
        .where("needs_reorder")
        .isEmpty()
    )


def test_output_depends_on_seed_but_not_partitioning(spark):
    def generate(num_partitions, seed):
        orders, products, stores = (
            df.repartition(num_partitions)
            for df in (
                synthetic.orders(spark, 200, 9, 5),
                synthetic.products(spark, 50),
                synthetic.stores(spark, 5),
            )
        )
        items = synthetic.order_items(orders, products, seed)
        inventory = synthetic.inventory(stores, products, seed)
        return collect_sorted_tuples(items), collect_sorted_tuples(inventory)

    assert generate(1, seed=7) == generate(7, seed=7) != generate(1, seed=8)
    multi_partition_df = synthetic.customers(spark, 400_000).where("customer_id <= 50")
    assert collect_sorted_tuples(multi_partition_df) == collect_sorted_tuples(
        synthetic.customers(spark, 50)
    )


@pytest.mark.parametrize(
    ("job", "table", "sizes"),
    [
        (generation.generate_customers, "retail_customers", [5]),
        (generation.generate_products, "products", [5]),
        (generation.generate_stores, "stores", [4]),
        (generation.generate_orders, "retail_orders", [8]),
        (generation.generate_order_items, "order_items", range(8, 49)),
        (generation.generate_inventory, "inventory", range(1, 21)),
    ],
)
def test_generated_table_has_comments_and_is_overwritten_on_rerun(
    spark, odd, workspace, job, table, sizes
):
    first_run = collect_sorted_tuples(job(spark, odd, workspace))
    assert len(first_run) in sizes
    assert collect_sorted_tuples(job(spark, odd, workspace)) == first_run
    assert all(
        field.metadata["comment"]
        for field in read_checked(spark, workspace, table).schema
    )
    assert spark.catalog.getTable(
        workspace.table(RETAIL_TABLES[table].name)
    ).description


def test_generated_star_schema_passes_audits(spark, tiny, workspace):
    report = {
        row["stored_name"]: row
        for row in collect_dicts(generation.build_star_schema(spark, tiny, workspace))
    }
    assert {
        name: row["row_count"] for name, row in report.items() if row["phase"] == 1
    } == {
        "demo_customers_a": 100,
        "demo_products_a": 40,
        "demo_stores_a": 60,
        "demo_orders_a": 1000,
    }
    assert report["demo_order_items_a"]["row_count"] == pytest.approx(3500, rel=0.08)
    assert report["demo_inventory_a"]["row_count"] == pytest.approx(
        0.63 * 40 * 60, rel=0.2
    )
    assert (
        audits.duplicate_key_report(spark, workspace)
        .where("null_key_rows + repeated_keys > 0")
        .collect()
        == []
    )
    assert not any(
        r["orphan_rows"]
        for r in collect_dicts(audits.orphan_key_report(spark, workspace))
    )
    assert (
        audits.business_rule_report(spark, workspace)
        .where("failed_rows + unknown_rows > 0")
        .collect()
        == []
    )
    # With 40 products, only the first two categories of the taxonomy are used.
    assert {
        row["category"]
        for row in collect_dicts(sales.revenue_by_category(spark, workspace))
    } == {"Skincare", "Haircare"}


def test_second_phase_is_skipped_when_first_phase_fails(spark, workspace):
    settings = Settings(
        workspace.schema, workspace.folder, customers=0, products=3, stores=2, orders=5
    )
    with pytest.raises(ValueError, match="at least one customer"):
        generation.write_star_schema(spark, settings)
    assert not workspace.exists("order_items") and not workspace.exists("inventory")
    assert (
        generation.write_star_schema(spark, replace(settings, customers=2)).count() == 6
    )


def test_empty_sources_produce_empty_tables(spark, empty):
    assert [
        row["row_count"]
        for row in collect_dicts(generation.build_star_schema(spark, empty))
    ] == [0] * 6
