"""Generators for synthetic retail tables of any size. Each is lazy and deterministic for a seed on any cluster."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_add,
    dayofmonth,
    exp,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    rint,
    sequence,
    when,
)

from storelens.functions.draws import SeededRandom, round_robin
from storelens.functions.expressions import constant_array
from storelens.operators.running import SLICE_COL, with_row_index
from storelens.plans.retail import vocabulary
from storelens.plans.retail.model import (
    IN_STORE,
    ONLINE,
    STOCK_DATE,
    STORE_FORMATS,
    StoreFormat,
)
from storelens.session import get_shuffle_partitions, compute_task_count
from storelens.settings import DEFAULT_SEED

# Sampling weights, in percent.
TIER_WEIGHTS = {"Bronze": 40, "Silver": 30, "Gold": 20, "Platinum": 10}
CHANNEL_WEIGHTS = {IN_STORE: 60, ONLINE: 40}
PAYMENT_WEIGHTS = {
    "Credit Card": 40,
    "Debit Card": 25,
    "Digital Wallet": 15,
    "Gift Card": 12,
    "Cash": 8,
}
QUANTITY_WEIGHTS = {1: 60, 2: 32, 3: 7.467, 4: 0.267, 5: 0.267}
SKIN_TYPES = ("oily", "dry", "combination", "normal", "sensitive")

# Inclusive (start, end) date ranges.
SIGNUP_PERIOD = (date(2019, 1, 1), date(2024, 12, 31))
OPENING_PERIOD = (date(2010, 1, 1), date(2024, 6, 30))
ORDER_PERIOD = (date(2023, 1, 1), date(2024, 12, 31))

MAX_LINES_PER_ORDER = 6
_NUM_BUCKETS = 4096


def customers(spark: SparkSession, count: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate customers with IDs 1 to ``count``, each with a consistent city and state."""
    rng = SeededRandom(seed, "customer_id")
    state_cities = [
        {"state": state, "cities": cities}
        for state, cities in vocabulary.CITIES_BY_STATE.items()
    ]
    customers_df = _generate_ids(spark, count, "customer_id").select(
        "customer_id",
        rng.choice("first name", vocabulary.FIRST_NAMES).alias("first_name"),
        rng.choice("last name", vocabulary.LAST_NAMES).alias("last_name"),
        rng.choice("state", constant_array(state_cities)).alias("home"),
    )
    return customers_df.select(
        "customer_id",
        "first_name",
        "last_name",
        expr(
            f"lower(first_name || '.' || last_name) || customer_id || '@{vocabulary.EMAIL_DOMAIN}' AS email"
        ),
        rng.weighted("tier", TIER_WEIGHTS).alias("loyalty_tier"),
        rng.choice("preferred channel", (ONLINE, IN_STORE)).alias("preferred_channel"),
        rng.choice("skin type", SKIN_TYPES).alias("skin_type"),
        rng.choice("city", col("home.cities")).alias("city"),
        "home.state",
        rng.day("signup", *SIGNUP_PERIOD).alias("signup_date"),
    )


def products(spark: SparkSession, count: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate products with IDs 1 to ``count``.

    Names are assigned round-robin from the taxonomy, and prices are sampled from the category's price range.
    """
    rng = SeededRandom(seed, "product_id")
    products_df = _generate_ids(spark, count, "product_id").withColumn(
        "entry", round_robin("product_id", vocabulary.TAXONOMY)
    )
    price_cents = rng.integer(
        "price", col("entry.lowest_cents"), col("entry.highest_cents")
    )
    return products_df.select(
        "product_id",
        rng.choice("brand", vocabulary.BRANDS).alias("brand"),
        "entry.product_name",
        "entry.category",
        "entry.subcategory",
        (price_cents / 100).alias("unit_price"),
        rng.chance("organic", 0.25).alias("is_organic"),
        _round_to_places(rng.uniform("rating", 2.5, 5.0), 1).alias("rating"),
    )


def stores(spark: SparkSession, count: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate stores with IDs 1 to ``count``, with round-robin locations and a floor area based on store format."""
    rng = SeededRandom(seed, "store_id")
    stores_df = _generate_ids(spark, count, "store_id").select(
        "store_id",
        round_robin("store_id", vocabulary.LOCATIONS).alias("site"),
        rng.weighted(
            "format", {name: fmt.store_share for name, fmt in STORE_FORMATS.items()}
        ).alias("store_type"),
    )
    area = rng.integer(
        "area",
        _get_store_format_value(lambda fmt: fmt.smallest_area),
        _get_store_format_value(lambda fmt: fmt.largest_area),
    )
    manager_name = concat_ws(
        " ",
        rng.choice("manager first name", vocabulary.MANAGER_FIRST_NAMES),
        rng.choice("manager last name", vocabulary.MANAGER_LAST_NAMES),
    )
    return stores_df.select(
        "store_id",
        concat_ws(" ", lit(vocabulary.CHAIN_NAME), "site.city").alias("store_name"),
        "site.city",
        "site.state",
        "site.zip_code",
        area.cast("int").alias("square_footage"),
        "store_type",
        rng.day("opening", *OPENING_PERIOD).alias("opening_date"),
        manager_name.alias("manager_name"),
    )


def orders(
    spark: SparkSession,
    count: int,
    customer_count: int,
    store_count: int,
    seed: int = DEFAULT_SEED,
    season: Mapping[int, float] | None = None,
) -> DataFrame:
    """Generate orders with IDs 1 to ``count`` and log-normally distributed totals.

    Dates are sampled uniformly unless ``season`` maps calendar months to relative daily order volumes.
    """
    if count and not (customer_count and store_count):
        raise ValueError("Orders need at least one customer and one store")
    rng = SeededRandom(seed, "order_id")
    amount = _round_to_places(exp(rng.normal("amount") * 0.7 + 3.5), 2)
    orders_df = _generate_ids(spark, count, "order_id").select(
        "order_id",
        rng.weighted("channel", CHANNEL_WEIGHTS).alias("channel"),
        least(greatest(amount, lit(5.0)), lit(500.0)).alias("total_amount"),
    )
    discount_rate = when(
        rng.chance("discounted", 0.30), rng.uniform("discount", 0.05, 0.25)
    ).otherwise(0.0)
    return orders_df.select(
        "order_id",
        rng.integer("customer", 1, customer_count).alias("customer_id"),
        "channel",
        when(col("channel") == IN_STORE, rng.integer("store", 1, store_count)).alias(
            "store_id"
        ),
        (
            _sample_seasonal_date(rng, season)
            if season
            else rng.day("date", *ORDER_PERIOD)
        ).alias("order_date"),
        rng.weighted("payment", PAYMENT_WEIGHTS).alias("payment_method"),
        "total_amount",
        _round_to_places(discount_rate * col("total_amount"), 2).alias(
            "discount_amount"
        ),
    )


def order_items(
    orders_df: DataFrame, products_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate one to six lines per order, each for a catalog product at its list price.

    Product IDs may have gaps, so each line samples a catalog row index. Sampling is uniform, so the join
    has no hot keys. A line's ID is its order's contiguous row index followed by one digit, because appending
    a digit to the order ID itself could overflow.
    """
    indexed_orders_df = _with_row_index(
        orders_df.select("order_id"), "order_id", "order_number"
    )
    catalog_size = products_df.count()
    catalog_df = _with_row_index(
        products_df.select("product_id", "unit_price"), "product_id", "shelf"
    )
    line_count = SeededRandom(seed, "order_id").integer("lines", 1, MAX_LINES_PER_ORDER)
    rng = SeededRandom(seed, "order_id", "line")
    discount_rate = when(
        rng.chance("discounted", 0.20),
        _round_to_places(rng.uniform("discount", 0.05, 0.30), 2),
    )
    return (
        indexed_orders_df.withColumn("line", explode(sequence(lit(1), line_count)))
        .withColumn("shelf", rng.integer("product", 0, catalog_size - 1))
        .join(catalog_df, "shelf")
        .select(
            expr("order_number * 10 + line AS order_item_id"),
            "order_id",
            "product_id",
            rng.weighted("quantity", QUANTITY_WEIGHTS).alias("quantity"),
            "unit_price",
            discount_rate.otherwise(0.0).alias("discount_pct"),
        )
    )


def inventory(
    stores_df: DataFrame,
    products_df: DataFrame,
    seed: int = DEFAULT_SEED,
    as_of: date = STOCK_DATE,
    reorder_basis: Literal["most_stock", "quantity_on_hand"] = "most_stock",
) -> DataFrame:
    """Generate inventory for the share of the catalog that each store's format carries.

    The reorder point is 10% to 25% of ``reorder_basis``. This defaults to the format's maximum stock level, since a
    reorder point derived from the quantity on hand is always below that quantity and never triggers a reorder.

    At least 40% of all store-product pairs are output, so the cross join's cost is proportional to the result.
    Products are hash-partitioned and stores are replicated to every partition, so neither side has to be small.
    """
    num_partitions = get_shuffle_partitions(stores_df.sparkSession)
    replicated_stores_df = stores_df.select(
        expr(f"explode(sequence(0, {num_partitions - 1}))").alias("lane"),
        "store_id",
        _get_store_format_value(lambda fmt: fmt.catalog_share).alias("catalog_share"),
        _get_store_format_value(lambda fmt: fmt.least_stock).alias("least_stock"),
        _get_store_format_value(lambda fmt: fmt.most_stock).alias("most_stock"),
    )
    rng = SeededRandom(seed, "store_id", "product_id")
    quantity_on_hand = rng.integer("stock", col("least_stock"), col("most_stock"))
    return (
        products_df.selectExpr(
            "product_id", f"pmod(hash(product_id), {num_partitions}) AS lane"
        )
        .repartitionById(num_partitions, "lane")
        .join(
            replicated_stores_df.repartitionById(num_partitions, "lane").hint("merge"),
            "lane",
        )
        .filter(rng.chance("carried", col("catalog_share")))
        .withColumn("quantity_on_hand", quantity_on_hand.cast("int"))
        .select(
            "store_id",
            "product_id",
            "quantity_on_hand",
            (rng.uniform("reorder point", 0.10, 0.25) * col(reorder_basis))
            .cast("int")
            .alias("reorder_point"),
            rng.day("restocked", as_of - timedelta(days=89), as_of).alias(
                "last_restocked_date"
            ),
        )
        .selectExpr("*", "quantity_on_hand <= reorder_point AS needs_reorder")
    )


def _generate_ids(spark: SparkSession, count: int, id_col: str) -> DataFrame:
    num_partitions = compute_task_count(spark, count, least=50_000, most=2_000_000)
    return spark.range(1, count + 1, numPartitions=num_partitions).toDF(id_col)


def _with_row_index(df: DataFrame, key_col: str, index_col: str) -> DataFrame:
    """Add a contiguous, zero-based row index whose order depends only on the key values."""
    bucketed_df = df.withColumn(
        SLICE_COL, expr(f"pmod(xxhash64(bigint({key_col})), {_NUM_BUCKETS})")
    )
    return with_row_index(bucketed_df, index_col, [], [key_col])


def _get_store_format_value(getter: Callable[[StoreFormat], float]) -> Column:
    """Look up an attribute of the store's format. Unknown formats fall back to Express, the smallest."""
    cases = [
        when(col("store_type") == name, getter(fmt))
        for name, fmt in STORE_FORMATS.items()
    ]
    return coalesce(*cases, lit(getter(STORE_FORMATS["Express"])))


def _round_to_places(value: Column, places: int) -> Column:
    """Round with ``rint``. Continuous samples never tie, so the costly decimal arithmetic of ``round`` is unneeded."""
    return rint(value * 10**places) / 10**places


def _sample_seasonal_date(rng: SeededRandom, season: Mapping[int, float]) -> Column:
    start_date, end_date = ORDER_PERIOD
    weights: dict[date, float] = {}
    for offset in range((end_date - start_date).days + 1):
        month = (start_date + timedelta(days=offset)).replace(day=1)
        weights[month] = weights.get(month, 0) + season.get(month.month, 1)
    month_start = rng.weighted("month", weights)
    return date_add(
        month_start,
        rng.integer("day", 0, dayofmonth(last_day(month_start)) - 1).cast("int"),
    )
