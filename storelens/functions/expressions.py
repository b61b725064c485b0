"""Helpers that reduce expression size and avoid repeated evaluation."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    explode,
    from_json,
    lit,
    schema_of_json,
    transform,
)


def constant_array(values: Iterable) -> Column:
    """Build a single array constant from strings, numbers or dicts of them, avoiding one expression per value."""
    json_literal = lit(json.dumps(list(values)))
    return from_json(json_literal, schema_of_json(json_literal))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator so it is evaluated once. Select it as a top-level column.

    Catalyst inlines a regular column into downstream filters and lambdas, recomputing it at each reference.
    """
    return explode(array(expr))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it repeatedly or in a loop."""
    return transform(array(value), body)[0]
