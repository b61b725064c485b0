"""Fictional names for the synthetic tables. They are built from syllables, so none is a real person or company."""

from __future__ import annotations

from itertools import islice, product
from typing import NamedTuple


def _combine_word_parts(
    prefixes: str, suffixes: str, separator: str = ""
) -> tuple[str, ...]:
    return tuple(
        separator.join(pair) for pair in product(prefixes.split(), suffixes.split())
    )


CHAIN_NAME = "Velloria"
EMAIL_DOMAIN = "velloria.example"

FIRST_NAMES = _combine_word_parts(
    "Al Bren Cor Dav El Jor Mir Tes", "ana elle ico issa oren uin"
)
LAST_NAMES = _combine_word_parts(
    "Ashen Bram Kell Morr Quill Thorn", "brook dale gart ovic wyn"
)
MANAGER_FIRST_NAMES = FIRST_NAMES[::5]
MANAGER_LAST_NAMES = LAST_NAMES[::3]
BRANDS = _combine_word_parts(
    "Auvelle D'Orvane Élunia Nimbrel Sorrowen Tavique",
    "Botanics Cosmetics Labs Rituals Studio",
    " ",
)

STATES = ("AV", "BR", "CY", "DL", "EV", "FN", "GW", "HL", "JS", "KT")
_CITIES = _combine_word_parts(
    "Amber Birch Clover Dun Elder Fallow Glim Heather Ivy Juniper",
    "ford haven mere stead wick",
)
CITIES_BY_STATE = {state: _CITIES[i :: len(STATES)] for i, state in enumerate(STATES)}


class Location(NamedTuple):
    city: str
    state: str
    zip_code: str


LOCATIONS = tuple(
    Location(city, STATES[i % len(STATES)], f"{1_013 + 1_979 * i:05d}")
    for i, city in enumerate(_CITIES)
)


class Category(NamedTuple):
    name: str
    product_names: int
    lowest_cents: int
    highest_cents: int
    subcategories: tuple[str, ...]


# Product categories in catalog order, each with its number of product names and its price range.
CATEGORIES = (
    Category(
        "Skincare",
        33,
        899,
        6800,
        ("Face Wash", "Day Cream", "Elixir", "Sun Fluid", "Tonic", "Eye Balm", "Peel"),
    ),
    Category(
        "Haircare",
        22,
        799,
        4800,
        ("Hair Wash", "Rinse", "Scalp Drops", "Pomade", "Hair Pack"),
    ),
    Category(
        "Makeup",
        32,
        599,
        5500,
        ("Tint", "Cover Stick", "Lip Colour", "Lash Coat", "Liner", "Rouge", "Base"),
    ),
    Category("Nails", 16, 399, 2400, ("Enamel", "Cuticle Care", "Nail Decal", "Soak")),
    Category(
        "Fragrance", 14, 1299, 9500, ("Scent", "Body Spray", "Splash", "Scent Oil")
    ),
    Category(
        "Tools & Accessories",
        17,
        499,
        7500,
        ("Applicator", "Tweezers", "Comb", "Pouch"),
    ),
)
_PRODUCT_LINES = ("Everyday", "Velvet", "Radiant", "Midnight", "Meadow")


class CatalogEntry(NamedTuple):
    product_name: str
    subcategory: str
    category: str
    lowest_cents: int
    highest_cents: int


TAXONOMY = tuple(
    CatalogEntry(
        f"{line} {subcategory}",
        subcategory,
        category.name,
        category.lowest_cents,
        category.highest_cents,
    )
    for category in CATEGORIES
    for line, subcategory in islice(
        product(_PRODUCT_LINES, category.subcategories), category.product_names
    )
)
