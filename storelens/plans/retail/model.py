"""Semantic model for the star schema: relations, store formats, and named measures, dimensions and filters."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

ONLINE, IN_STORE = "online", "in-store"

# Revenue always comes from the order lines. An order's total_amount is only approximate.
LINE_REVENUE = (
    "order_items.unit_price * order_items.quantity * (1 - order_items.discount_pct)"
)

# Date of the inventory snapshot.
STOCK_DATE = date(2024, 12, 31)


class StoreFormat(NamedTuple):
    store_share: float
    smallest_area: int
    largest_area: int
    catalog_share: float
    least_stock: int
    most_stock: int


# Per format: share of stores, min/max floor area, share of the catalog stocked, min/max stock per product.
STORE_FORMATS = {
    "Flagship": StoreFormat(0.10, 8_000, 15_000, 0.90, 10, 159),
    "Standard": StoreFormat(0.60, 3_000, 7_000, 0.70, 5, 104),
    "Express": StoreFormat(0.30, 800, 2_500, 0.40, 2, 41),
}


class Relation(NamedTuple):
    """A many-to-one relationship from ``child`` to ``parent``; the join key has the same name in both tables."""

    child: str
    key: str
    parent: str


RELATIONS = (
    Relation("retail_orders", "customer_id", "retail_customers"),
    Relation("retail_orders", "store_id", "stores"),
    Relation("order_items", "order_id", "retail_orders"),
    Relation("order_items", "product_id", "products"),
    Relation("inventory", "store_id", "stores"),
    Relation("inventory", "product_id", "products"),
)


@dataclass(frozen=True)
class Term:
    """A single-table SQL expression that can be looked up by name or synonym."""

    name: str
    table: str
    sql: str
    synonyms: tuple[str, ...] = ()

    @property
    def phrases(self) -> set[str]:
        return {normalize_phrase(phrase) for phrase in (self.name, *self.synonyms)}


class Quantity(NamedTuple):
    """A row-level expression aggregated with a sum, or with a distinct count if ``distinct`` is set."""

    sql: str
    distinct: bool = False

    def aggregate(self, expr: str) -> str:
        return f"count(DISTINCT {expr})" if self.distinct else f"sum({expr})"


# Business synonyms for numeric columns.
COLUMN_SYNONYMS = (
    Term(
        "quantity_on_hand",
        "inventory",
        "quantity_on_hand",
        ("stock", "inventory level", "stock level"),
    ),
    Term(
        "discount_pct",
        "order_items",
        "discount_pct",
        ("discount rate", "discount percentage"),
    ),
    Term("total_amount", "retail_orders", "total_amount", ("order total",)),
    Term("square_footage", "stores", "square_footage", ("store size",)),
)

QUANTITIES = {
    "revenue": Quantity(LINE_REVENUE),
    "units": Quantity("order_items.quantity"),
    "orders": Quantity("order_items.order_id", distinct=True),
    "discounts": Quantity("order_items.discount_pct"),
    "discount_values": Quantity("int(order_items.discount_pct IS NOT NULL)"),
    "placed": Quantity("1"),
    "stock": Quantity("inventory.quantity_on_hand"),
    "reorders": Quantity("int(inventory.needs_reorder)"),
    "ratings": Quantity("products.rating"),
    "rating_values": Quantity("int(products.rating IS NOT NULL)"),
    "prices": Quantity("products.unit_price"),
    "price_values": Quantity("int(products.unit_price IS NOT NULL)"),
    "stocked_products": Quantity("inventory.product_id", distinct=True),
    # Margin is null for order lines whose product has no known cost.
    "margin": Quantity(
        f"{LINE_REVENUE} - order_items.quantity * product_costs.unit_cost"
    ),
    **{f"{c.name}_sum": Quantity(f"{c.table}.{c.sql}") for c in COLUMN_SYNONYMS},
    **{
        f"{c.name}_values": Quantity(f"CAST({c.table}.{c.sql} IS NOT NULL AS INT)")
        for c in COLUMN_SYNONYMS
    },
}


class Measure(Term):
    """A term whose ``sql`` is a formula over aggregated quantities, each referenced by a ``{name}`` placeholder."""

    @property
    def quantities(self) -> dict[str, Quantity]:
        return {
            name: quantity
            for name, quantity in QUANTITIES.items()
            if f"{{{name}}}" in self.sql
        }

    @property
    def over_totals(self) -> str:
        """The formula with each placeholder replaced by the aggregate column of the same name."""
        return self.sql.format(**{name: name for name in self.quantities})


MEASURES = (
    Measure(
        "Line Item Revenue",
        "order_items",
        "{revenue}",
        (
            "revenue",
            "sales",
            "net revenue",
            "spend",
            "spent",
            "spending",
            "lifetime spend",
        ),
    ),
    Measure("Units", "order_items", "{units}", ("units sold", "popular")),
    Measure("Orders With Lines", "order_items", "{orders}", ("orders", "order count")),
    Measure(
        "All Orders", "retail_orders", "{placed}", ("orders are there", "orders placed")
    ),
    Measure("Order Value", "order_items", "try_divide({revenue}, {orders})"),
    Measure("Basket Size", "order_items", "try_divide({units}, {orders})"),
    Measure(
        "Discount",
        "order_items",
        "try_divide({discounts}, {discount_values})",
        ("discount rate",),
    ),
    Measure("Stock Level", "inventory", "{stock}", ("stock", "inventory level")),
    Measure(
        "Inventory Reorders",
        "inventory",
        "{reorders}",
        ("reorder", "reorders", "reordered"),
    ),
    Measure(
        "Rating",
        "products",
        "try_divide({ratings}, {rating_values})",
        ("ratings", "rated", "customer rating"),
    ),
)

FILTERS = (
    Term(
        "Online Orders",
        "retail_orders",
        f"retail_orders.channel = '{ONLINE}'",
        ("online",),
    ),
    Term(
        "In-Store Orders",
        "retail_orders",
        f"retail_orders.channel = '{IN_STORE}'",
        ("in-store",),
    ),
)

DIMENSIONS = (
    Term(
        "category",
        "products",
        "products.category",
        ("categories", "product category", "product categories"),
    ),
    Term(
        "subcategory",
        "products",
        "products.subcategory",
        ("product subcategory", "subcategories"),
    ),
    Term("brand", "products", "products.brand", ("brands",)),
    Term(
        "product",
        "products",
        "coalesce(products.product_name, '') || ' #' || products.product_id",
        ("products",),
    ),
    Term("product_name", "products", "products.product_name"),
    Term("is_organic", "products", "products.is_organic", ("organic",)),
    Term("list_price", "products", "products.unit_price", ("price",)),
    Term("channel", "retail_orders", "retail_orders.channel", ("channels",)),
    Term(
        "payment_method",
        "retail_orders",
        "retail_orders.payment_method",
        ("payment methods",),
    ),
    Term(
        "order_date",
        "retail_orders",
        "retail_orders.order_date",
        ("date", "day", "days", "daily"),
    ),
    Term(
        "order_month",
        "retail_orders",
        "trunc(retail_orders.order_date, 'month')",
        ("month", "months", "monthly"),
    ),
    Term(
        "order_quarter",
        "retail_orders",
        "year(retail_orders.order_date) || '-Q' || quarter(retail_orders.order_date)",
        ("quarter", "quarters", "quarterly"),
    ),
    Term(
        "order_year",
        "retail_orders",
        "year(retail_orders.order_date)",
        ("year", "years", "yearly"),
    ),
    Term(
        "day_of_week",
        "retail_orders",
        "dayname(retail_orders.order_date)",
        ("day of the week", "weekday"),
    ),
    Term(
        "day_of_month",
        "retail_orders",
        "day(retail_orders.order_date)",
        ("day of the month",),
    ),
    Term(
        "month_of_year",
        "retail_orders",
        "month(retail_orders.order_date)",
        ("month of the year",),
    ),
    Term(
        "week_year",
        "retail_orders",
        "extract(YEAROFWEEK FROM retail_orders.order_date)",
    ),
    Term("customer_id", "retail_orders", "retail_orders.customer_id"),
    Term("store_id", "retail_orders", "retail_orders.store_id"),
    Term(
        "customer", "retail_customers", "retail_customers.customer_id", ("customers",)
    ),
    Term(
        "loyalty_tier",
        "retail_customers",
        "retail_customers.loyalty_tier",
        ("tier", "tiers", "loyalty tiers", "customer tier", "customer loyalty tier"),
    ),
    Term("skin_type", "retail_customers", "retail_customers.skin_type"),
    Term(
        "customer_state",
        "retail_customers",
        "retail_customers.state",
        ("state", "states"),
    ),
    Term(
        "customer_city", "retail_customers", "retail_customers.city", ("city", "cities")
    ),
    Term(
        "store",
        "stores",
        "coalesce(stores.store_name, '') || ' #' || stores.store_id",
        ("stores",),
    ),
    Term("store_name", "stores", "stores.store_name"),
    Term("store_type", "stores", "stores.store_type", ("store format", "store types")),
    Term("store_state", "stores", "stores.state", ("state", "states")),
    Term("store_city", "stores", "stores.city", ("city", "cities")),
)


def normalize_phrase(phrase: str) -> str:
    return " ".join(phrase.lower().replace("_", " ").replace("-", " ").split())


def resolve_term[T: Term](terms: Iterable[T], name: str) -> T:
    """Look up a term by name or synonym. Raise if unknown or ambiguous, since a guess could report the wrong metric."""
    matches = [term for term in terms if normalize_phrase(name) in term.phrases]
    if not matches:
        raise LookupError(f"Unknown name: {name!r}")
    if len(matches) > 1:
        raise LookupError(
            f"{name!r} is ambiguous: it may mean {' or '.join(term.name for term in matches)}"
        )
    return matches[0]


def get_join_paths(table: str) -> dict[str, tuple[Relation, ...]]:
    """Return the join path to every table reachable from ``table`` without fan-out."""
    paths: dict[str, tuple[Relation, ...]] = {table: ()}
    for relation in RELATIONS:
        if relation.child == table:
            paths |= {
                target: (relation, *subpath)
                for target, subpath in get_join_paths(relation.parent).items()
            }
    return paths


def get_required_relations(table: str, terms: Iterable[Term]) -> list[Relation]:
    """Return the relations needed to join ``table`` to the terms' tables, in dependency order."""
    paths = get_join_paths(table)
    required = set()
    for term in terms:
        if term.table not in paths:
            raise LookupError(f"{term.name} does not describe the rows of {table}")
        required.update(paths[term.table])
    return [path[-1] for path in paths.values() if path and path[-1] in required]
