"""Tests that free-text questions are either fully answered, matching the reports and reference SQL, or refused."""

import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, concat_ws, expr

from storelens.operators.frames import create_local_df
from storelens.plans.assistant import data_questions
from storelens.plans.assistant.data_questions_sql import (
    CONVERSATION_ANSWERS,
    BENCHMARK_ANSWERS,
)
from storelens.plans.retail import profiles, sales, stock
from storelens.sources.schemas import RETAIL_TABLES
from storelens.sources.tables import read_table
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    get_physical_plan,
    collect_dicts,
    write_tables,
)

REVENUE = "i.unit_price * quantity * (1 - discount_pct)"
WITH_ORDERS = "JOIN retail_orders USING (order_id)"
WITH_PRODUCTS = "JOIN products USING (product_id)"
WITH_CUSTOMERS = f"{WITH_ORDERS} JOIN retail_customers USING (customer_id)"
PRODUCT, STORE = (
    f"coalesce({name}_name, '') || ' #' || {name}_id" for name in ("product", "store")
)
TODAY = date(2024, 3, 31)

# Maps each question to its equivalent report, grouping expressions and measure column.
REPORT_CASES = {
    "What is our total revenue for each product category?": (
        sales.revenue_by_category,
        "category",
        "total_revenue",
    ),
    "Who are our top 10 customers by lifetime spend?": (
        sales.top_customers_by_spend,
        "customer_id",
        "lifetime_spend",
    ),
    "Show the trend of monthly sales": (
        sales.monthly_revenue,
        "order_month",
        "monthly_revenue",
    ),
    "revenue per channel": (sales.revenue_by_channel, "channel", "total_revenue"),
    "Average order value for each loyalty tier": (
        sales.order_value_by_tier,
        "loyalty_tier",
        "avg_order_value",
    ),
    "The 10 best-selling brands": (
        sales.top_brands_by_revenue,
        "brand",
        "total_revenue",
    ),
    "top 10 products by sales": (
        sales.top_products_by_revenue,
        PRODUCT,
        "total_revenue",
    ),
    "Which store has the best average order value?": (
        sales.top_store_by_order_value,
        STORE,
        "avg_order_value",
    ),
    "Does spending differ between tiers?": (
        sales.spending_by_tier,
        "loyalty_tier",
        "total_revenue",
    ),
    "What share of revenue comes from organic products?": (
        sales.organic_revenue_share,
        "organic_pct",
    ),
    "Per channel, which categories are most popular?": (
        sales.category_popularity_by_channel,
        *("channel", "category", "units"),
    ),
    "Which stores have most items needing reorder?": (
        stock.stores_by_reorder_count,
        STORE,
        "needs_reorder_count",
    ),
    "Monthly revenue in 2024": (
        sales.monthly_revenue_for_year,
        "order_month",
        "monthly_revenue",
    ),
    "Rank brands by average customer rating": (
        profiles.brand_ratings,
        "brand",
        "avg_rating",
    ),
    "Mean basket size per channel and tier": (
        sales.basket_size_by_channel_and_tier,
        *("channel", "loyalty_tier", "avg_units"),
    ),
}


def _build_revenue_sql(where, group_by=None, joins=WITH_ORDERS):
    return f"SELECT {group_by or "''"}, sum({REVENUE}) FROM order_items i {joins} WHERE {where} {'GROUP BY 1' if group_by else ''}"


SQL_CASES = {
    "Revenue where category != Nails": _build_revenue_sql(
        "category <> 'Nails'", joins=WITH_PRODUCTS
    ),
    "revenue except Skincare and nails": _build_revenue_sql(
        "category NOT IN ('Skincare', 'Nails')", joins=WITH_PRODUCTS
    ),
    "Revenue of all but Nails": _build_revenue_sql(
        "category <> 'Nails'", joins=WITH_PRODUCTS
    ),
    "Sales of non-organic products": _build_revenue_sql(
        "NOT is_organic", joins=WITH_PRODUCTS
    ),
    "Sales of products with a rating below 3.5": _build_revenue_sql(
        "rating < 3.5", joins=WITH_PRODUCTS
    ),
    "Revenue for year < 2024": _build_revenue_sql("year(order_date) < 2024"),
    "Revenue after 2024-12-24": _build_revenue_sql("order_date >= '2024-12-25'"),
    "Revenue January-March 2024": _build_revenue_sql(
        "order_date BETWEEN '2024-01-01' AND '2024-03-31'"
    ),
    "Revenue in Q2 2024": _build_revenue_sql(
        "order_date BETWEEN '2024-04-01' AND '2024-06-30'"
    ),
    "revenue between March and May 2024": _build_revenue_sql(
        "order_date BETWEEN '2024-03-01' AND '2024-05-31'"
    ),
    "Revenue from Nov 2023 to Feb 2024": _build_revenue_sql(
        "order_date BETWEEN '2023-11-01' AND '2024-02-29'"
    ),
    "Revenue 2022-2024": _build_revenue_sql("year(order_date) BETWEEN 2022 AND 2024"),
    "Revenue in 1999": _build_revenue_sql("year(order_date) = 1999"),
    "Revenue in 2024 for March": _build_revenue_sql(
        "strftime(order_date, '%Y-%m') = '2024-03'"
    ),
    "revenue last month": _build_revenue_sql(
        "strftime(order_date, '%Y-%m') = '2024-02'"
    ),
    "Revenue in 2024 except March": _build_revenue_sql(
        "year(order_date) = 2024 AND month(order_date) <> 3"
    ),
    "Revenue last year vs this year": _build_revenue_sql(
        "year(order_date) IN (2023, 2024)", "year(order_date)::VARCHAR"
    ),
    "Show organic products": f"SELECT {PRODUCT}, 1 FROM products WHERE is_organic",
    "Which stores need the most reorders?": f"""SELECT {STORE}, count(DISTINCT product_id)
        FROM inventory JOIN stores USING (store_id) WHERE needs_reorder GROUP BY 1""",
    "What is the revenue of Skincare?": f"""SELECT '', sum({REVENUE}) FROM order_items i {WITH_PRODUCTS}
        WHERE category IN ('Skincare')""",
    "revenue in December 2024": f"""SELECT '', sum({REVENUE}) FROM order_items i {WITH_ORDERS}
        WHERE month(order_date) = 12 AND year(order_date) = 2024""",
    "units in 2023 and 2024": f"""SELECT year(order_date)::VARCHAR, sum(quantity) FROM order_items {WITH_ORDERS}
        WHERE year(order_date) IN (2023, 2024) GROUP BY 1""",
    "orders in week 52": """SELECT isoyear(order_date)::VARCHAR, count(*) FROM retail_orders
        WHERE week(order_date) = 52 GROUP BY 1""",
    "How many online orders were placed over the last 3 weeks?": """SELECT '', count(*) FROM retail_orders
        WHERE channel = 'online' AND order_date > (SELECT max(order_date) - 21 FROM retail_orders)""",
    "Compare sales between online and in-store channels": f"""SELECT channel, sum({REVENUE})
        FROM order_items i {WITH_ORDERS}
        WHERE channel IN ('online', 'in-store') GROUP BY 1""",
    "Which states have the most revenue?": f"""SELECT coalesce(state, '(null)'), sum({REVENUE})
        FROM order_items i {WITH_ORDERS}
        JOIN retail_customers USING (customer_id) GROUP BY 1""",
    "Which products need to be reordered, and at which stores?": """SELECT store_id || '|' || product_id,
        sum(quantity_on_hand) FROM inventory WHERE needs_reorder GROUP BY 1""",
    "How many gold customers are there?": "SELECT '', count(*) FROM retail_customers WHERE loyalty_tier = 'Gold'",
    "Rank every product by revenue": f"SELECT {PRODUCT}, sum({REVENUE}) FROM order_items i {WITH_PRODUCTS} GROUP BY 1",
    "margin please": f"""SELECT '', sum({REVENUE} - quantity * unit_cost)
        FROM order_items i JOIN product_costs USING (product_id)""",
    "average stock level": "SELECT '', avg(quantity_on_hand) FROM inventory",
    "Revenue 2023-2024 except March": _build_revenue_sql(
        "year(order_date) IN (2023, 2024) AND month(order_date) <> 3"
    ),
    "Revenue since March 2024 until May 2024": _build_revenue_sql(
        "order_date BETWEEN '2024-03-01' AND '2024-05-31'"
    ),
    "Revenue in the last 30 days": _build_revenue_sql(
        "order_date BETWEEN '2024-03-01' AND '2024-03-30'"
    ),
    "Sales of products rated above .5": _build_revenue_sql(
        "rating > 0.5", joins=WITH_PRODUCTS
    ),
    "2024 top months by revenue": _build_revenue_sql(
        "year(order_date) = 2024", "strftime(order_date, '%Y-%m-01')"
    ),
    "Revenue by day of the week in 2024": _build_revenue_sql(
        "year(order_date) = 2024", "strftime(order_date, '%a')"
    ),
    "What percentage of revenue from Gold customers is online?": f"""
        SELECT '', 100 * sum({REVENUE}) FILTER (channel = 'online') / sum({REVENUE})
        FROM order_items i {WITH_CUSTOMERS} WHERE loyalty_tier = 'Gold'""",
    "What percentage of customers are Gold?": """
        SELECT '', 100 * count_if(loyalty_tier = 'Gold') / count(*) FROM retail_customers""",
    "How many products need reordering?": "SELECT '', count(DISTINCT product_id) FROM inventory WHERE needs_reorder",
    "How many stores per city?": "SELECT coalesce(city, '(null)'), count(*) FROM stores GROUP BY 1",
    "Average price by category": "SELECT coalesce(category, '(null)'), avg(unit_price) FROM products GROUP BY 1",
}

# Maps easily misparsed questions to simpler equivalents that must generate the same SQL.
EQUIVALENT_QUESTIONS = {
    "Revenue of top 5 products by units": "Top 5 products by units and revenue",
    "Revenue of orders in 2024": "Revenue in 2024",
    "Online orders and revenue": "Orders and revenue online",
    "What share of revenue comes from products that are organic?": "Share of revenue from organic products",
    "How many orders were placed by Gold customers?": "Number of orders of Gold customers",
    "Revenue from customers in the Gold tier": "Revenue of Gold customers",
    "What is the total revenue across all channels?": "Total revenue",
    "Average rating of products by category": "Rating by category",
    "Top 5 brands by revenue in the Nails category": "Top 5 brands by revenue of Nails",
    "Which stores have the most products needing reorder?": "Which stores need the most reorders?",
    "How much revenue did we make in the last 3 months?": "Revenue from December 2023 to February 2024",
    "Can you show me which brand sold the most units?": "Top 1 brand by units",
}

REFUSED = [
    None,
    " ? ",
    "orders by status",
    "discount by store type for Zork'; --",
    "Revenue of Gold customers vs online",
    "revenue except Nails and Gold customers",
    "Compare Gold and online revenue",
    "Revenue of Gold customers and Nails",
    "Which stores need stock?",
    "revenue except",
    "revenue > 2024",
    "revenue / units",
    "revenue - Nails",
    "revenue 2024-2022",
    "revenue in March 2023 and 2024",
    "revenue before 2023 or after 2024",
    "revenue online or in 2024",
    "revenue on 2024-02-30",
    "sales of brands with rating >= 4",
    "And in units?",
    "stock level per tier",
    "rating in 2024",
    "revenue and rating by brand",
    "revenue over 2000",
    "revenue for week 58",
    "revenue through March 2024",
    "How many customers have orders?",
    "brands with at least 5 orders",
    "average revenue",
    "total rating",
    "sales to Gold customers or online",
    "top 3 products by revenue per category",
    "percentage of order value from organic products",
    "What is the employee discount?",
    "Revenue by discount",
    "How many orders have a discount?",
    "Total revenue and online revenue",
    "How many sales in 2024?",
    "Number of ratings by brand",
    "How many products did we sell?",
    "May we have revenue by category?",
    "What percentage of Gold revenue is in 2024?",
    "Revenue of organic and non-organic products",
    "Revenue in March 2023-2024",
    "Revenue after 2022 to 2023",
    "Revenue from March 2024 on",
    "Revenue between 2023 and now",
    "Revenue except in March and Nails",
    "Revenue of the last 3 products",
    "Does Nails have the most revenue by category?",
    "Top 5 Gold customers by revenue per category",
]


def _get_answers(spark, source, texts):
    questions_df = create_local_df(
        spark, enumerate(texts), "question_id int, query_text string"
    )
    rows_by_question = defaultdict(list)
    answers_df = data_questions.answer_from_data(
        spark, source, questions_df, TODAY
    ).in_full("question_id")
    for row in collect_dicts(answers_df.orderBy("place")):
        rows_by_question[row["query_text"]].append(row)
    return rows_by_question


def _extract_group_measures(rows):
    return [(row["group_value"], row["measure_value"]) for row in rows]


@pytest.fixture(scope="module")
def answers(spark, sample):
    ranking_questions = [
        "top 150 products by revenue",
        "Where is discount lowest, per brand?",
    ]
    return _get_answers(
        spark, sample, [*REPORT_CASES, *SQL_CASES, *REFUSED, *ranking_questions]
    )


@pytest.mark.parametrize("question", REPORT_CASES)
def test_answer_matches_report(spark, sample, answers, question):
    report, *group_exprs, measure_col = REPORT_CASES[question]
    label = concat_ws(
        "|",
        *(
            expr(f"coalesce(string({group_expr}), '(null)')")
            for group_expr in group_exprs
        ),
    )
    assert_same_rows(
        report(spark, sample).select(label, col(measure_col).cast("double")),
        _extract_group_measures(answers[question]),
    )


@pytest.mark.parametrize("question", SQL_CASES)
def test_answer_matches_reference_sql(sample, answers, question):
    expected = run_duckdb_query(
        sample,
        f"SELECT label, value::DOUBLE FROM ({SQL_CASES[question]}) AS answer(label, value)",
    )
    assert_same_rows(expected, _extract_group_measures(answers[question]))


@pytest.mark.parametrize("question", REFUSED)
def test_refuses_unsupported_or_ambiguous_question(answers, question):
    [row] = answers[question]
    assert not row["answered"] and row["refusal"] and row["sql_text"] is None


def test_equivalent_questions_generate_same_sql(spark, odd):
    texts = [*EQUIVALENT_QUESTIONS, *EQUIVALENT_QUESTIONS.values()]
    questions_df = create_local_df(
        spark, enumerate(texts), "question_id int, query_text string"
    )
    parsed_df = data_questions.answer_from_data(
        spark, odd, questions_df, TODAY
    ).questions
    sql_by_question = dict(parsed_df.select("query_text", "sql_text").collect())
    assert [text for text in texts if sql_by_question[text] is None] == []
    assert [
        text
        for text, canonical in EQUIVALENT_QUESTIONS.items()
        if sql_by_question[text] != sql_by_question[canonical]
    ] == []


def test_rankings_are_complete_and_sorted(answers):
    full_ranking = answers["Rank every product by revenue"]
    assert [row["place"] for row in full_ranking] == list(
        range(1, len(full_ranking) + 1)
    ) and len(full_ranking) > 300
    top_products = answers["top 150 products by revenue"]
    assert [row["group_value"] for row in top_products] == [
        row["group_value"] for row in full_ranking[:150]
    ]
    discounts = [
        round(value, 6)
        for _, value in _extract_group_measures(
            answers["Where is discount lowest, per brand?"]
        )
    ]
    months = [
        month
        for month, _ in _extract_group_measures(answers["Monthly revenue in 2024"])
    ]
    assert discounts == sorted(discounts) and months == sorted(months)


def test_questions_with_same_query_shape_run_in_one_batch(spark, tiny, monkeypatch):
    batch_sizes = []
    original_run = data_questions._run

    def spy_run(spark, source, statements, shape, part):
        batch_sizes.append(shape.size)
        return original_run(spark, source, statements, shape, part)

    monkeypatch.setattr(data_questions, "_run", spy_run)
    cases = [
        (top_n, category, year)
        for top_n in (1, 2, 3)
        for category in ("Nails", "Skincare")
        for year in (2023, 2024)
    ]
    rows_by_question = _get_answers(
        spark,
        tiny,
        [
            f"top {top_n} brands by sales of {category} in {year}"
            for top_n, category, year in cases
        ],
    )
    assert batch_sizes == [len(cases)]
    for top_n, category, year in cases:
        where = f"category = '{category}' AND year(order_date) = {year}"
        sql = _build_revenue_sql(
            where, "coalesce(brand, '(null)')", f"{WITH_ORDERS} {WITH_PRODUCTS}"
        )
        expected = run_duckdb_query(tiny, f"{sql} ORDER BY 2 DESC LIMIT {top_n}")
        assert_same_rows(
            expected,
            _extract_group_measures(
                rows_by_question[f"top {top_n} brands by sales of {category} in {year}"]
            ),
        )


@pytest.mark.parametrize("copies", [1, 2], ids=["unique keys", "repeated stores"])
def test_query_shapes_share_one_fact_table_join(spark, tmp_path, monkeypatch, copies):
    directly_joined_tables = []
    original_run = data_questions._run

    def spy_run(spark, source, statements, shape, part):
        result_df = original_run(spark, source, statements, shape, part)
        if any("order_items.parquet" in path for path in result_df.inputFiles()):
            directly_joined_tables.append(shape.tables[-1])
        return result_df

    monkeypatch.setattr(data_questions, "_run", spy_run)
    source = write_tables(
        tmp_path,
        **EDGE_CASE_TABLES | {"stores": list(EDGE_CASE_TABLES["stores"]) * copies},
    )
    texts = [
        f"revenue by {dimension}"
        for dimension in ("brand", "channel", "tier", "store", "product")
    ]
    texts += [
        "orders by category",
        "margin by tier",
        "units by brand in 2023",
        "units by brand in 2024",
    ]
    texts += ["revenue of organic products", "percentage of sales from Gold"]
    questions_df = create_local_df(
        spark, enumerate(texts), "question_id int, query_text string"
    )
    result = data_questions.answer_from_data(spark, source, questions_df, TODAY)
    assert directly_joined_tables == ["stores"] * (copies - 1)
    rows = result.rows.collect()
    for statement, sql in result.questions.select("statement", "sql_text").collect():
        assert_same_rows(
            run_duckdb_query(source, sql),
            [row[1:] for row in rows if row.statement == statement],
            sql,
        )


def test_follow_up_generates_same_sql_as_standalone_question(spark, odd):
    # Pairs of (turn text, equivalent standalone question); None means the turn must be refused.
    turn_cases = [
        ("Top 3 brands by sales in 2023", "Top 3 brands by sales in 2023"),
        ("Without Nails", "Top 3 brands by sales without Nails in 2023"),
        ("Thanks!", None),
        (
            "And not Skincare, last quarter",
            "Top 3 brands by sales except Nails and Skincare in Q4 2023",
        ),
        (
            "In units, by tier instead",
            "Top 3 tiers by units except Nails and Skincare in Q4 2023",
        ),
        ("Only Nails", "Top 3 tiers by units of Nails from October to December 2023"),
        (
            "What share of sales comes from Gold customers?",
            "Percentage of sales from Gold",
        ),
        ("What about Silver?", "Percentage of sales from Silver"),
        ("And for zork?", None),
        ("And in 2024?", None),
        ("How many orders?", "Number of orders"),
        ("By category", "Orders per category"),
        (
            "Only products with rating < 3",
            "Orders of products with rating < 3 per category",
        ),
        (
            "With a rating of at least 4",
            "Orders of products with rating >= 4 per category",
        ),
        ("Now units", "Units of products with rating >= 4 per category"),
    ]
    conversations = {0: [text for text, _ in turn_cases]} | {
        index: [standalone]
        for index, (_, standalone) in enumerate(turn_cases, start=1)
        if standalone
    }
    rows = [
        (conversation_id, *turn)
        for conversation_id, texts in conversations.items()
        for turn in enumerate(texts, start=1)
    ]
    turns_df = create_local_df(
        spark, reversed(rows), "conversation_id int, turn int, query_text string"
    )
    parsed_turns = collect_dicts(
        data_questions.answer_conversations(spark, odd, turns_df, TODAY).questions
    )
    sql_by_turn = {
        (row["conversation_id"], row["turn"]): row["sql_text"] for row in parsed_turns
    }
    for index, (text, standalone) in enumerate(turn_cases, start=1):
        assert sql_by_turn[0, index] == sql_by_turn.get((index, 1)) and bool(
            standalone
        ) == bool(sql_by_turn[0, index]), text


@pytest.mark.parametrize(
    ("job", "by_hand"),
    [
        pytest.param(
            data_questions.answer_filtered_questions, BENCHMARK_ANSWERS, id="questions"
        ),
        pytest.param(
            data_questions.answer_data_conversations,
            CONVERSATION_ANSWERS,
            id="conversations",
        ),
    ],
)
def test_benchmark_answers_match_reference_and_generated_sql(
    spark, any_source, job, by_hand
):
    answers_df = job(spark, any_source)
    assert_matches_sql(answers_df.drop("sql_text"), any_source, by_hand)
    rows = collect_dicts(answers_df.filter("answered"))
    session = spark.newSession()
    for table_name in RETAIL_TABLES:
        read_table(session, any_source, table_name).createOrReplaceTempView(table_name)
    for sql in {row["sql_text"] for row in rows}:
        actual = [
            (row["group_value"], row["measure"], row["measure_value"])
            for row in rows
            if row["sql_text"] == sql
        ]
        assert_same_rows(session.sql(sql), actual)
        assert_same_rows(run_duckdb_query(any_source, sql), actual)


def test_filter_values_handle_special_characters_and_keyword_collisions(
    spark, tmp_path
):
    brand = "D'Or {x} \\"
    products = [
        {"product_id": 1, "brand": brand, "rating": 2.0},
        {"product_id": 2, "brand": "Other", "rating": 4.0},
    ]
    stores = [
        {"store_id": area, "state": state, "square_footage": area}
        for state, area in (("OR", 10), ("ME", 30))
    ]
    source = write_tables(
        tmp_path, **EDGE_CASE_TABLES | {"products": products, "stores": stores}
    )
    rows_by_question = _get_answers(
        spark,
        source,
        ["rating of d'or x", "Show me the store size in OR", "SHOW ME THE STORE SIZE"],
    )
    assert {
        text: _extract_group_measures(rows) for text, rows in rows_by_question.items()
    } == {
        "rating of d'or x": [("", 2)],
        "Show me the store size in OR": [("", 10)],
        "SHOW ME THE STORE SIZE": [("", 20)],
    }


def test_random_phrase_combinations_are_answered_or_refused(spark, odd):
    rng = random.Random(0)
    phrases = """revenue, orders, stock, margin, store size, by, per state, customers, products, month, gold, online,
        organic, needing reorder, top, lowest, 0, 3, rows, 2024, march, week 9, last 2 weeks, share, from, average,
        how many, which, or, items, except, vs, -, >=, rating, list, q1, before, last month""".split(
        ","
    )
    texts = {" ".join(rng.choices(phrases, k=rng.randint(2, 5))) for _ in range(200)}
    questions_df = create_local_df(
        spark, enumerate(sorted(texts)), "question_id int, query_text string"
    )
    parsed_questions = collect_dicts(
        data_questions.answer_from_data(spark, odd, questions_df).questions
    )
    assert len(parsed_questions) == len(texts) and {
        row["answered"] for row in parsed_questions
    } == {True, False}
    assert all(row["answered"] == (row["refusal"] is None) for row in parsed_questions)


def test_additive_order_counts_use_bitmaps_and_are_exact(spark, tmp_path, monkeypatch):
    plans_by_sql = {}
    original_run = data_questions._run

    def spy_run(spark, source, statements, shape, part):
        result_df = original_run(spark, source, statements, shape, part)
        plans_by_sql[shape.text] = get_physical_plan(result_df)
        return result_df

    monkeypatch.setattr(data_questions, "_run", spy_run)
    rng = random.Random(0)
    order_ids = [*range(-70, 140), 2**32, 2**32 + 63, 2**63 - 1, -(2**63)]
    order_dates = [date(2024, 1, 5), date(2024, 3, 9), date(2023, 7, 1), None]
    channels = ["online", "in-store", None]
    orders = [
        {
            "order_id": order_id,
            "order_date": rng.choice(order_dates),
            "channel": rng.choice(channels),
        }
        for order_id in order_ids
    ]
    categories = ["Nails", "Skincare", "Skincare", "Fragrance", None]
    products = [
        {"product_id": product_id, "category": category, "brand": "B"}
        for product_id, category in enumerate(categories)
    ]
    order_items = [
        (item_id, rng.choice([*order_ids, None]), rng.randrange(6), 2, 1.0, 0.0)
        for item_id in range(900)
    ]
    source = write_tables(
        tmp_path,
        **EDGE_CASE_TABLES
        | dict(retail_orders=orders, products=products, order_items=order_items),
    )
    additive_questions = [
        "basket size by channel",
        "orders by category",
        "basket size by product",
        "top 2 categories by orders",
    ]
    additive_questions += [
        "orders by brand in 2023",
        "orders by brand in 2024",
        "orders of organic products in 2019",
    ]
    # An order may have items in both remaining categories, so per-category counts are not additive.
    non_additive_question = "orders by channel, except Nails"
    questions_df = create_local_df(
        spark,
        enumerate([*additive_questions, non_additive_question]),
        "question_id int, query_text string",
    )
    result = data_questions.answer_from_data(spark, source, questions_df, TODAY)
    rows = result.rows.collect()
    for text, statement, sql in result.questions.select(
        "query_text", "statement", "sql_text"
    ).collect():
        expected = run_duckdb_query(
            source, f"CREATE MACRO try_divide(a, b) AS a / nullif(b, 0); {sql}"
        )
        assert_same_rows(
            expected, [row[1:] for row in rows if row.statement == statement], sql
        )
        assert ("count(distinct" in plans_by_sql.get(sql, "")) == (
            text == non_additive_question
        ), text
