"""Parse the time periods in a question into filter conditions on the order date."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from storelens.plans.assistant.mentions import (
    YEARS,
    Mentions,
    UnanswerableQuestionError,
)
from storelens.plans.assistant.statements import Condition
from storelens.plans.retail.model import DIMENSIONS, Term, resolve_term

# Time grains from finest to coarsest, identified by their dimension names.
GRAINS = ("order_date", "order_month", "order_quarter", "order_year")

_DAY, _MONTH, _QUARTER, _YEAR = GRAINS
_MONTHS_PER_GRAIN = {_MONTH: 1, _QUARTER: 3, _YEAR: 12}
# Sentinel for a month or quarter given without a year, which is treated as recurring annually.
_PLACEHOLDER_YEAR = 4

_DATE = resolve_term(DIMENSIONS, _DAY)
_MONTH_OF_YEAR = resolve_term(DIMENSIONS, "month_of_year")
_WEEK = Term("week_of_year", _DATE.table, f"weekofyear({_DATE.sql})")
_DAYS_BEFORE_LATEST = Term(
    "days_before_latest",
    _DATE.table,
    f"datediff((SELECT max(order_date) FROM {_DATE.table}), {_DATE.sql})",
)


@dataclass(frozen=True)
class _Period:
    """A date range parsed from mentions ``start`` to ``end``. ``sign`` is the operator applied to the order date."""

    start: int
    end: int
    grain: str
    first: date
    last: date
    sign: str = "="

    @property
    def recurs(self) -> bool:
        return self.first.year == _PLACEHOLDER_YEAR

    @property
    def bounds(self) -> tuple:
        return (
            (self.first.month, self.last.month)
            if self.recurs
            else (self.first, self.last)
        )


def parse_periods(
    question: Mentions, today: date
) -> tuple[list[Condition], list[Term]]:
    """Return the date filters, plus a group-by dimension when needed to keep multiple or recurring periods separate."""
    conditions = [
        Condition(
            f"the last {question[pos + 1].phrase} weeks",
            _DAYS_BEFORE_LATEST,
            "{it} < {}",
            (7 * int(question[pos + 1].phrase),),
        )
        for pos in question.take_sequence("recent", "number", "weeks")
    ]
    weeks = [
        int(question[pos + 1].phrase)
        for pos in question.take_sequence("week", "number")
    ]
    periods = _merge_ranges(
        question,
        _resolve_years(
            question,
            _apply_comparison_operators(question, _extract_periods(question, today)),
        ),
    )
    if weeks:
        if (
            len(weeks) > 1
            or not 1 <= weeks[0] <= 53
            or any((p.grain, p.sign) != (_YEAR, "=") for p in periods)
        ):
            raise UnanswerableQuestionError("That is not one week of the calendar")
        years = [y for p in periods for y in range(p.first.year, p.last.year + 1)]
        week_year = "week_year"
        conditions.append(Condition.among(_WEEK, weeks))
        conditions += (
            [Condition.among(resolve_term(DIMENSIONS, week_year), years)]
            if years
            else []
        )
        return conditions, (
            [] if len(years) == 1 else [resolve_term(DIMENSIONS, week_year)]
        )

    included = [p for p in periods if p.sign == "="]
    bounds = [p for p in periods if p.sign != "="]
    if (
        len({period.grain for period in included}) > 1
        or len({period.recurs for period in included}) > 1
    ):
        raise UnanswerableQuestionError(
            "Periods of different lengths cannot be told apart"
        )
    is_open_ended = any(bound.sign != "!=" for bound in bounds)
    if is_open_ended and any(
        periods[0].end < pos < periods[-1].start for pos in question.find("or")
    ):
        raise UnanswerableQuestionError(
            "Alternative bounds of a period are not understood"
        )
    conditions += [_build_period_condition([bound]) for bound in bounds] + (
        [_build_period_condition(included)] if included else []
    )
    needs_grouping = len(included) > 1 or any(period.recurs for period in included)
    return conditions, (
        [resolve_term(DIMENSIONS, included[0].grain)] if needs_grouping else []
    )


def _build_period_condition(periods: list[_Period]) -> Condition:
    term = _MONTH_OF_YEAR if periods[0].recurs else _DATE
    op = periods[0].sign
    unit = "month" if periods[0].recurs else "date"
    if op not in ("=", "!="):
        bound = periods[0].bounds[op in ("<=", ">")]
        return Condition(f"{unit} {op} {bound}", term, f"{{it}} {op} {{}}", (bound,))
    negation = "not " if op == "!=" else ""
    label = " and ".join("{} to {}".format(*period.bounds) for period in periods)
    predicate = " OR ".join(
        [f"{{it}} {negation.upper()}BETWEEN {{}} AND {{}}"] * len(periods)
    )
    return Condition(
        f"{unit} {negation}{label}",
        term,
        f"({predicate})",
        tuple(v for p in periods for v in p.bounds),
    )


def _get_period_bounds(day: date, grain: str, offset: int = 0) -> tuple[date, date]:
    """Return the first and last date of the period containing ``day``, shifted by ``offset`` periods."""
    if grain == _DAY:
        return (day + timedelta(days=offset),) * 2
    months = _MONTHS_PER_GRAIN[grain]
    start_month = ((12 * day.year + day.month - 1) // months + offset) * months
    period_start, next_start = (
        date(month // 12, month % 12 + 1, 1)
        for month in (start_month, start_month + months)
    )
    return period_start, next_start - timedelta(days=1)


def _extract_periods(question: Mentions, today: date) -> list[_Period]:
    periods = [
        _parse_trailing_period(question, pos, today)
        for pos in question.take_sequence("recent", "number", "dimension")
    ]
    number_positions = (
        pos for pos in question.unused("number") if not question.is_row_count(pos)
    )
    year_positions = [
        pos for pos in number_positions if int(question[pos].phrase) in YEARS
    ]
    for pos in sorted(
        [*year_positions, *question.find("month", "quarter", "relative", "date")]
    ):
        question.use(pos)
        kind = question[pos].kind
        phrase = question[pos].phrase
        meaning = question[pos].meaning
        offset = 0
        if kind == "relative":
            grain = meaning
            day = today
            offset = int(question[pos].meanings[meaning])
        elif kind == "number":
            grain, day = _YEAR, date(int(phrase), 1, 1)
        elif kind == "date":
            grain, day = _DAY, _parse_iso_date(phrase)
        else:
            grain = f"order_{kind}"
            day = date(_PLACEHOLDER_YEAR, int(meaning), 1)
        periods.append(
            _Period(pos, pos, grain, *_get_period_bounds(day, grain, offset))
        )
    return sorted(periods, key=lambda period: period.start)


def _parse_trailing_period(question: Mentions, pos: int, today: date) -> _Period:
    """Parse a trailing window such as "the last 3 months". Like "last month", it covers only completed periods."""
    length = int(question[pos + 1].phrase)
    grain = question[pos + 2].meaning
    if (
        grain not in (_DAY, _MONTH, _QUARTER)
        or question[pos].phrase == "over"
        or not 0 < length < 1000
    ):
        raise UnanswerableQuestionError(
            f"'{question[pos].phrase} {length} {question[pos + 2].phrase}' is not understood as a period"
        )
    return _Period(
        pos,
        pos + 2,
        grain,
        _get_period_bounds(today, grain, -length)[0],
        _get_period_bounds(today, grain, -1)[1],
    )


def _parse_iso_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise UnanswerableQuestionError(f"{text} is no day of the calendar") from None


def _apply_comparison_operators(
    question: Mentions, periods: list[_Period]
) -> list[_Period]:
    """Reads "before 2024", "year < 2024" and "except May and June". In "revenue > 2024", the mark finds no use."""
    parsed: list[_Period] = []
    for period in periods:
        op_pos = question.before(period.start, "in", "for", "the")
        op = "="
        operand_pos = question.before(op_pos, "is")
        if question[op_pos].kind in ("bound", "except"):
            op = question[op_pos].meaning
            question.use(op_pos)
        elif question[op_pos].kind == "compare" and question[operand_pos].meaning in (
            _DAY,
            period.grain,
        ):
            op = question[op_pos].meaning
            question.use(op_pos, operand_pos)
        elif (
            parsed
            and parsed[-1].sign == "!="
            and question.before(period.start, "and", "or") == parsed[-1].end
        ):
            op = "!="
        parsed.append(replace(period, sign=op))
    return parsed


def _resolve_years(question: Mentions, periods: list[_Period]) -> list[_Period]:
    """Assign each month or quarter the next year mentioned, falling back to the last one.

    "2024 except March" keeps the filter on 2024. An exclusion or bound that follows several years applies to each.
    """
    years, resolved, consumed_years = (
        [period for period in periods if period.grain == _YEAR],
        [],
        set(),
    )
    for period in periods:
        applies_to_each_year = (
            period.sign != "=" and len(years) > 1 and years[-1].end < period.start
        )
        if period.recurs and years and not applies_to_each_year:
            year = next((year for year in years if year.start > period.end), years[-1])
            is_adjacent = question.before(year.start, "of") == period.end
            if is_adjacent or year.sign == "=":
                consumed_years |= {year} if is_adjacent or period.sign == "=" else set()
                first, last = _get_period_bounds(
                    period.first.replace(year=year.first.year), period.grain
                )
                period = replace(
                    period,
                    end=year.end if is_adjacent else period.end,
                    first=first,
                    last=last,
                )
        resolved.append(period)
    return [period for period in resolved if period not in consumed_years]


def _merge_ranges(question: Mentions, periods: list[_Period]) -> list[_Period]:
    """Merge "March-May" or "between March and May" into one range, unless the question compares the two periods."""
    for period in periods:
        prev_kind = question[period.start - 1].kind
        next_phrase = question[period.end + 1].phrase
        if (prev_kind, next_phrase) == ("from", "on") or (
            prev_kind == "between" and period == periods[-1]
        ):
            raise UnanswerableQuestionError(
                "It is not clear where that range of periods ends"
            )
    merged = periods[:1]
    is_comparison = question.says("compare", "compared", "differ")
    for period in periods[1:]:
        previous = merged[-1]
        connector = question[period.start - 1]
        is_between = (
            connector.phrase == "and" and question[previous.start - 1].kind == "between"
        )
        is_range = (
            is_between
            or connector.kind in ("dash", "to")
            or connector.phrase == "until"
        )
        if (
            previous.end + 2 != period.start
            or previous.sign not in ("=", "!=")
            or not is_range
        ):
            merged.append(period)
            continue
        question.use(period.start - 1)
        if (
            is_comparison
            and (is_between or connector.phrase == "to")
            and question[previous.start - 1].kind != "from"
        ):
            merged.append(period)
        elif (
            period.last < previous.first
            or period.recurs != previous.recurs
            or period.grain == _YEAR != previous.grain
        ):
            raise UnanswerableQuestionError(
                "It is not clear where that range of periods begins"
            )
        else:
            merged[-1] = replace(previous, end=period.end, last=period.last)
    return merged
