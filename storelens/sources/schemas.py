"""Source table schemas and their published table and column comments."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class RetailTable:
    """A star schema table definition. ``columns`` maps each column name to its data type and comment."""

    source_name: str
    key: tuple[str, ...]
    comment: str
    columns: Mapping[str, tuple[str, str]]

    @property
    def name(self) -> str:
        return get_short_name(self.source_name)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, (data_type, _) in self.columns.items()
        )

    @property
    def column_comments(self) -> dict[str, str]:
        return {column: comment for column, (_, comment) in self.columns.items()}


def get_short_name(source_name: str) -> str:
    """Return a source table's name within a workspace, without the workspace prefix and postfix."""
    return source_name.removeprefix("retail_")


CUSTOMERS = RetailTable(
    "retail_customers",
    ("customer_id",),
    "One row per customer account, with the customer's loyalty tier, habits and home.",
    {
        "customer_id": ("bigint", "The account's key."),
        "first_name": ("string", "The customer's given name."),
        "last_name": ("string", "The customer's family name."),
        "email": ("string", "Contact address; meant to belong to one account only."),
        "loyalty_tier": (
            "string",
            "From lowest to highest: Bronze, Silver, Gold, Platinum.",
        ),
        "preferred_channel": (
            "string",
            "Where the customer likes to shop: 'online' or 'in-store'.",
        ),
        "skin_type": ("string", "The skin type that the customer stated."),
        "city": (
            "string",
            "The city the customer lives in, which need not be where they shop.",
        ),
        "state": ("string", "Two-letter code of the state the customer lives in."),
        "signup_date": ("date", "The day the account was opened."),
    },
)
PRODUCTS = RetailTable(
    "products",
    ("product_id",),
    "One row per catalog entry. Names repeat, so group by the key.",
    {
        "product_id": ("bigint", "The catalog entry's key."),
        "brand": ("string", "The label it is sold under."),
        "product_name": (
            "string",
            "The name on the shelf; several entries may share it.",
        ),
        "category": ("string", "One of the six departments."),
        "subcategory": ("string", "The kind of product within its category."),
        "unit_price": (
            "double",
            "List price in USD. Order lines hold the price that was paid.",
        ),
        "is_organic": ("boolean", "True if it is sold as organic."),
        "rating": ("double", "Shoppers' mean score, from 1 to 5."),
    },
)
STORES = RetailTable(
    "stores",
    ("store_id",),
    "One row per physical store.",
    {
        "store_id": ("bigint", "The store's key."),
        "store_name": (
            "string",
            "The name over the door; stores in one city may share it.",
        ),
        "city": ("string", "The city the store stands in."),
        "state": ("string", "Two-letter code of the state the store stands in."),
        "zip_code": ("string", "Five digits, kept as text for the leading zeros."),
        "square_footage": ("int", "Floor area in square feet."),
        "store_type": (
            "string",
            "The format, from largest to smallest: Flagship, Standard, Express.",
        ),
        "opening_date": ("date", "The store's first day of trade."),
        "manager_name": ("string", "Who runs the store now."),
    },
)
ORDERS = RetailTable(
    "retail_orders",
    ("order_id",),
    "One row per order, from the web shop or from a store.",
    {
        "order_id": ("bigint", "The order's key."),
        "customer_id": ("bigint", "The customer who ordered."),
        "channel": ("string", "How it was placed: 'online' or 'in-store'."),
        "store_id": ("bigint", "The store that took the order; null online."),
        "order_date": ("date", "The day it was placed."),
        "payment_method": ("string", "How it was paid."),
        "total_amount": (
            "double",
            "A rough total in USD. It isn't revenue, which comes from the lines.",
        ),
        "discount_amount": ("double", "USD taken off the whole order."),
    },
)
ORDER_ITEMS = RetailTable(
    "order_items",
    ("order_item_id",),
    "One row per order line. A line's revenue is unit_price * quantity * (1 - discount_pct).",
    {
        "order_item_id": ("bigint", "The line's key."),
        "order_id": ("bigint", "The order it belongs to."),
        "product_id": ("bigint", "The product that was sold."),
        "quantity": ("int", "Units sold, normally 1 to 5."),
        "unit_price": ("double", "USD per unit when it was sold, before the discount."),
        "discount_pct": (
            "double",
            "The fraction taken off the line, normally at most 0.30.",
        ),
    },
)
INVENTORY = RetailTable(
    "inventory",
    ("store_id", "product_id"),
    "Stock counts by store and product. The web shop's stock is not in it.",
    {
        "store_id": ("bigint", "The store that counted; first half of the key."),
        "product_id": (
            "bigint",
            "The product that was counted; second half of the key.",
        ),
        "quantity_on_hand": ("int", "Units in the store."),
        "reorder_point": ("int", "The stock at which more should be ordered."),
        "last_restocked_date": ("date", "The day of the latest delivery."),
        "needs_reorder": (
            "boolean",
            "The store's flag that stock has fallen to the reorder point.",
        ),
    },
)
RETAIL_TABLES = {
    t.source_name: t
    for t in (CUSTOMERS, PRODUCTS, STORES, ORDERS, ORDER_ITEMS, INVENTORY)
}

SPAN_TYPE_DDL = """struct<span_id: int, parent_span_id: int, span_name: string, span_type: string, duration_ms: bigint,
    input_tokens: int, output_tokens: int, failed: boolean, chunk_ids: array<string>>"""

SOURCE_SCHEMAS = {
    **{name: table.ddl for name, table in RETAIL_TABLES.items()},
    "doc_files": "upload_id bigint, file_name string, modified_at timestamp, content binary",
    "parsed_docs": "file_name string, parsed_content string, prepared_content string",
    "chunk_changes": """chunk_id string, commit_version bigint, change_type string, committed_at timestamp,
        source_file string, chunk_position int, chunk_to_retrieve string, chunk_to_embed string,
        embedding array<float>""",
    "chat_items": "item_id bigint, session_id bigint, created_at timestamp, item_json string",
    "agent_traces": f"""trace_id bigint, session_id bigint, question_id bigint, request_time timestamp,
        deployment string, trace_state string, request_text string, response_text string, duration_ms bigint,
        spans array<{SPAN_TYPE_DDL}>, route_label string, relevant_label boolean, safe_label boolean""",
    "eval_questions": """question_id bigint, query_text string, expected_facts array<string>,
        query_vector array<float>""",
    "product_costs": "product_id bigint, unit_cost double",
    "guideline_reviews": """review_id bigint, trace_id bigint, guideline_id bigint, guideline_name string,
        guideline_text string, passed_label boolean""",
    "layout_files": "file_id bigint, file_name string, content binary",
    "pages": "page_id bigint, url string, html string",
}
