"""Model a question as a query on the star schema and generate its SQL statement.

A statement has two parts. The ``asked`` CTE is one row of query parameters, such as a category or two dates. The rest
is the query template (``shape``): it aggregates the facts by every grouping and filter column, then joins them to
``asked``. Questions that share a template can therefore be batched into one query, with one ``asked`` row each. For a
single row, Spark constant-folds the parameters and pushes the predicates down to the scans.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import count
from typing import NamedTuple

from storelens.plans.retail.model import (
    Measure,
    Quantity,
    Relation,
    Term,
    normalize_phrase,
    get_required_relations,
    get_join_paths,
)

HIGHEST_FIRST, BY_NAME, LOWEST_FIRST = -1, 0, 1
NULL_GROUP = "(null)"

_LABELS = {
    "Line Item Revenue": "revenue",
    "Stock Level": "stock",
    "Inventory Reorders": "reorders",
}
_SQL_TYPES = {str: "STRING", int: "BIGINT", float: "DOUBLE", date: "DATE"}
# For a literal rank limit up to this value, Spark applies the window's top-k filter early, within each task.
_EARLY_LIMIT_THRESHOLD = 1000
_COSTS_RELATION = Relation("order_items", "product_id", "product_costs")


class Condition(NamedTuple):
    """A SQL predicate. In ``test``, ``{it}`` is the placeholder for the term and each ``{}`` for one of the values."""

    name: str
    term: Term
    test: str = "{it}"
    values: tuple = ()

    @classmethod
    def among(cls, term: Term, values: Sequence, negate: bool = False) -> Condition:
        values = tuple(dict.fromkeys(values))
        name = f"{normalize_phrase(term.name)} {'not ' * negate}{' or '.join(map(str, values))}"
        in_clause = f"{'NOT ' * negate}IN ({', '.join(['{}'] * len(values))})"
        return cls(
            name,
            term,
            "{it} " + (in_clause if len(values) > 1 else "<> {}" if negate else "= {}"),
            values,
        )


class Statement(NamedTuple):
    """A parameterized SQL statement.

    ``shape`` defines the ``answer`` CTE from ``tables`` and ``asked``, whose columns p0, p1... have the given ``types``.
    If every parent table has unique join keys, ``bitmap_shape`` gives the same result with cheaper distinct counts.
    """

    shape: str
    bitmap_shape: str
    tables: list[str]
    types: list[str]
    parameters: list[str]

    def text(self) -> str:
        """Render the SQL. Stored values are inlined as escaped literals; raw question text is never included."""
        escapes = {ord(char): f"\\u{ord(char):04x}" for char in "\\'{}"}
        columns = build_parameter_columns(
            [f"'{value.translate(escapes)}'" for value in self.parameters], self.types
        )
        params_cte = (
            f"asked AS (\n  SELECT '' AS statement, {', '.join(columns)}\n), "
            if columns
            else ""
        )
        return f"WITH {params_cte}{self.shape}\nSELECT group_value, measure, measure_value FROM answer"


def build_parameter_columns(exprs: Iterable[str], types: Sequence[str]) -> list[str]:
    return [
        f"CAST({expr} AS {sql_type}) AS p{i}"
        for i, (sql_type, expr) in enumerate(zip(types, exprs))
    ]


def get_join_relations(tables: Sequence[str]) -> list[Relation]:
    """Return the join relation for each table after the first, which is the fact table."""
    join_paths = get_join_paths(tables[0]) | {
        _COSTS_RELATION.parent: (_COSTS_RELATION,)
    }
    return [join_paths[table][-1] for table in tables[1:]]


def build_from_clause(tables: Sequence[str]) -> str:
    joins = (
        f"JOIN {parent} ON {child}.{key} = {parent}.{key}"
        for child, key, parent in get_join_relations(tables)
    )
    return "\n  ".join([f"FROM {tables[0]}", *joins])


@dataclass
class Request:
    """A parsed question. If ``part`` is set, the result is the percentage of the measure that matches its conditions.

    Conditions are keyed by what they filter on, so that a follow-up can replace one and keep the others.
    """

    measures: list[Measure] = field(default_factory=list)
    groups: list[Term] = field(default_factory=list)
    conditions: dict[str, Condition] = field(default_factory=dict)
    part: dict[str, Condition] = field(default_factory=dict)
    periods: list[Condition] = field(default_factory=list)
    period_groups: list[Term] = field(default_factory=list)
    ranking: int | None = None
    limit: int | None = None

    @property
    def all_groups(self) -> list[Term]:
        return list(dict.fromkeys([*self.groups, *self.period_groups]))

    @property
    def terms(self) -> list[Term]:
        return [
            *self.all_groups,
            *(condition.term for condition in [*self._filters(), *self.part.values()]),
        ]

    @property
    def direction(self) -> int:
        """The sort direction. Without an explicit ranking, time periods and store IDs use their natural order."""
        ordinal_terms = (
            "order_date",
            "order_month",
            "order_quarter",
            "order_year",
            "week_year",
            "store_id",
        )
        sort_by_name = self.all_groups and self.all_groups[0].name in ordinal_terms
        return self.ranking or (BY_NAME if sort_by_name else HIGHEST_FIRST)

    def summary(self) -> str:
        phrases = [" and ".join(measure.name for measure in self.measures)]
        phrases += [
            f"percentage of {condition.name}" for condition in self.part.values()
        ]
        phrases += [f"by {normalize_phrase(term.name)}" for term in self.all_groups]
        phrases += [condition.name for condition in self._filters()]
        limit_label = "bottom" if self.direction == LOWEST_FIRST else "top"
        return ", ".join(
            phrases + ([] if self.limit is None else [f"{limit_label} {self.limit}"])
        )

    def statement(self) -> Statement:
        """Build the SQL statement for this request.

        ``answer`` has one ``(group_value, measure, measure_value)`` row per group and measure, including nulls.
        """
        param_filters = [condition for condition in self._filters() if condition.values]
        parameters = [
            value
            for condition in [*param_filters, *self.part.values()]
            for value in condition.values
        ]
        parameters += [] if self.limit is None else [self.limit]
        keys = ["statement"] if parameters else []
        types = [_SQL_TYPES[type(value)] for value in parameters]
        templates = (
            self._shape(param_filters, keys, use_bitmaps)
            for use_bitmaps in (False, self._counts_add_up(param_filters))
        )
        return Statement(*templates, self._tables(), types, list(map(str, parameters)))

    def _shape(
        self, param_filters: Sequence[Condition], keys: list[str], use_bitmaps: bool
    ) -> str:
        param_names = (f"p{i}" for i in count())
        join_condition, part_predicate = (
            _combine_conditions(conditions, param_names)
            for conditions in (param_filters, self.part.values())
        )
        group_cols = [_column_alias(term) for term in self.all_groups]
        measure_exprs = self._values(part_predicate, use_bitmaps)

        label = (
            " || '|' || ".join(
                f"coalesce(CAST({column} AS STRING), '{NULL_GROUP}')"
                for column in group_cols
            )
            or "''"
        )
        columns = [*keys, f"{label} AS group_value"]
        columns += [
            f"CAST({sql} AS DOUBLE) AS {name}" for name, sql in measure_exprs.items()
        ]
        # Left join so that an ungrouped query returns one row even if no fact rows match.
        source = (
            f"asked {'' if group_cols else 'LEFT '}JOIN facts ON {join_condition}"
            if keys
            else "facts"
        )
        totals = [
            f"SELECT {'/*+ BROADCAST(asked) */ ' * len(keys)}{', '.join(columns)}",
            f"FROM {source}",
        ]
        totals += (
            [f"GROUP BY {', '.join(keys + group_cols)}"] if keys + group_cols else []
        )
        ctes = {
            "facts": self._facts([*param_filters, *self.part.values()], use_bitmaps),
            "totals": totals,
        }
        answer_source = "totals"
        if self.limit is not None:
            measure_order = (
                f"round({next(iter(measure_exprs))}, 6) * {self.direction} NULLS LAST, "
                if self.direction
                else ""
            )
            rank_expr = f"row_number() OVER (PARTITION BY statement ORDER BY {measure_order}group_value) AS place"
            rank_filter = f"place <= {next(param_names)}" + (
                f" AND place <= {_EARLY_LIMIT_THRESHOLD}"
                if self.limit <= _EARLY_LIMIT_THRESHOLD
                else ""
            )
            ctes["ranked"] = [f"SELECT *, {rank_expr} FROM totals"]
            answer_source = f"(SELECT ranked.* FROM ranked JOIN asked USING (statement) WHERE {rank_filter})"
        unpivot = f"UNPIVOT INCLUDE NULLS (measure_value FOR measure IN ({', '.join(measure_exprs)}))"
        ctes["answer"] = [f"SELECT * FROM {answer_source}", unpivot]
        return ", ".join(
            "\n  ".join([f"{name} AS (", *lines]) + "\n)"
            for name, lines in ctes.items()
        )

    def _filters(self) -> list[Condition]:
        return [*self.conditions.values(), *self.periods]

    def _quantities(self) -> dict[str, Quantity]:
        return {
            name: quantity
            for measure in self.measures
            for name, quantity in measure.quantities.items()
        }

    def _counts_add_up(self, conditions: Sequence[Condition]) -> bool:
        """Return whether distinct counts are additive across the values of the filter terms.

        This holds if each counted ID has only one value per filter term within a group, e.g. an order has one date.
        """
        join_paths = get_join_paths(self.measures[0].table)
        tables = {
            condition.term.table
            for condition in conditions
            if condition.term not in self.all_groups
        }
        join_keys = [
            [f"{child}.{key}" for child, key, _ in join_paths.get(table, ())]
            for table in tables
        ]
        distinct_keys = [
            quantity.sql
            for quantity in self._quantities().values()
            if quantity.distinct
        ]
        return not self.part and all(
            key in keys for key in distinct_keys for keys in join_keys
        )

    def _facts(self, conditions: Sequence[Condition], use_bitmaps: bool) -> list[str]:
        """Build the SQL lines that pre-aggregate the quantities by the grouping and filter terms."""
        terms = dict.fromkeys(
            [*self.all_groups, *(condition.term for condition in conditions)]
        )
        columns = [f"{term.sql} AS {_column_alias(term)}" for term in terms]
        columns += [
            _partial_aggregate_sql(name, quantity, use_bitmaps)
            for name, quantity in self._quantities().items()
        ]
        lines = [f"SELECT {', '.join(columns)}", build_from_clause(self._tables())]
        if static_filters := [
            c.test.format(it=c.term.sql) for c in self._filters() if not c.values
        ]:
            lines.append(f"WHERE {' AND '.join(static_filters)}")
        return [*lines, "GROUP BY ALL"]

    def _values(self, part_predicate: str, use_bitmaps: bool) -> dict[str, str]:
        if self.part:
            [quantity_name] = self.measures[0].quantities
            numerator = (
                f"coalesce(sum(CASE WHEN {part_predicate} THEN {quantity_name} END), 0)"
            )
            return {"percent": f"100 * {numerator} / nullif(sum({quantity_name}), 0)"}
        measure_exprs = {}
        for measure in self.measures:
            name = normalize_phrase(measure.name).replace(" ", "_")
            label = (
                "average"
                if name.startswith("mean_") and "average" not in measure_exprs
                else name
            )
            totals = {
                name: _final_aggregate_sql(name, quantity, use_bitmaps)
                for name, quantity in measure.quantities.items()
            }
            measure_exprs[_LABELS.get(measure.name, label)] = measure.sql.format(
                **totals
            )
        return measure_exprs

    def _tables(self) -> list[str]:
        fact_table = self.measures[0].table
        needs_costs = any("margin" in measure.quantities for measure in self.measures)
        cost_tables = [_COSTS_RELATION.parent] if needs_costs else []
        return [
            fact_table,
            *(
                relation.parent
                for relation in get_required_relations(fact_table, self.terms)
            ),
            *cost_tables,
        ]


def _partial_aggregate_sql(name: str, quantity: Quantity, use_bitmaps: bool) -> str:
    """Build the partial aggregate for a quantity.

    For a distinct count, the ID becomes an extra grouping key. With ``use_bitmaps``, each row packs 64 IDs, one per bit.
    """
    if not quantity.distinct:
        return f"{quantity.aggregate(quantity.sql)} AS {name}"
    if not use_bitmaps:
        return f"{quantity.sql} AS {name}"
    bitmap = f"bit_or(shiftleft(1L, int({quantity.sql} & 63)))"
    return (
        f"shiftright({quantity.sql}, 6) AS {name}_word, bit_count({bitmap}) AS {name}"
    )


def _final_aggregate_sql(name: str, quantity: Quantity, use_bitmaps: bool) -> str:
    return (
        f"coalesce(sum(facts.{name}), 0)"
        if use_bitmaps and quantity.distinct
        else quantity.aggregate(f"facts.{name}")
    )


def _column_alias(term: Term) -> str:
    return term.name.replace(" ", "_")


def _combine_conditions(
    conditions: Iterable[Condition], param_names: Iterable[str]
) -> str:
    predicates = (
        c.test.format(
            *(name for _, name in zip(c.values, param_names)), it=_column_alias(c.term)
        )
        for c in conditions
    )
    return " AND ".join(predicates) or "true"
