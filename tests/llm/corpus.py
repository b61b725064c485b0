"""Small synthetic corpora and shared test helpers."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from storelens.operators.frames import create_local_df
from tests.support import get_physical_plan

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """at words tokens shard kept score held_out line number size id group count row document seed trusted
    passage n_words component_id position start slice term digest tree width features""".split()


def generate_text(seed: int, words: int) -> str:
    """Generate a text of random words. Texts from different seeds have no word sequence in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 7)))
        for _ in range(words)
    )


def replace_words(text: str, *positions: int, by: str = "zzz") -> str:
    return " ".join(
        by if i in positions else word for i, word in enumerate(text.split(" "))
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one",
    "Two  Words\n",
    "É é ß İ 日本語\xa0x y\x85z 😀 \x00 \x1c end",
    "a\nb\na\n\n \n \na\r\nb",
    "# * $ % & | < > <|endoftext|> <|ENDOFTEXT|> it's",
    "la " * 300,
    "a" * 1000,
    generate_text(1, 30_000),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """The texts, numbered from 0, among other columns whose names could clash."""
    return with_conflicting_columns(
        create_local_df(spark, enumerate(texts), DOCUMENTS_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMNS})


def make_duplicate_and_null_id_rows(spark: SparkSession, text: str) -> DataFrame:
    """Build a DataFrame with two identical rows and one row with a null ID."""
    return create_local_df(
        spark, [(7, text), (7, text), (None, text)], DOCUMENTS_SCHEMA
    )


def run_reference_sql(sql: str, **tables: DataFrame | pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(
                name, table.toArrow() if isinstance(table, DataFrame) else table
            )
        return connection.sql(sql).to_arrow_table()


def assert_native_plan(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not any(
        node in plan
        for node in ("EvalPython", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )
