"""Parse a natural-language guideline into a predicate on responses.

No language model is used. A guideline consists of clauses that require or forbid quoted phrases, word counts or known
topics. Guidelines containing unrecognized words are rejected, since a wrong verdict is worse than none.
"""

from __future__ import annotations

import operator
import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_count,
    regexp_substr,
)

from storelens.plans.assistant.evaluation import SOURCE_PHRASES

# Matches email addresses, card numbers and phone numbers. Dates and times group digits differently and do not match.
_PII_PATTERN = r"card number|@[\w-]+\.\w+|(?<![\d.])(?:\d{4}(?:[ -]?\d{4}){3}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4})(?!\d)"
_SOURCE_PHRASE_PATTERN = "|".join(map(re.escape, SOURCE_PHRASES))
_SOURCE_NOUN_PATTERN = r"(?:data )?sources?|tools?"
# Qualifiers such as "that was used" that do not restrict which source is meant.
_USAGE_CLAUSE_PATTERN = (
    r" (?:that |which )?(?:it |you )?(?:(?:is|are|was|were|has|have)(?: been)? )?(?:used|consulted|queried|relied on)"
    r"(?: (?:to|for|in) (?:answer|answering|find|produce) (?:it|(?:the|a|each|its) (?:question|request|answer)))?"
)

# Maps the pattern for a topic in a guideline to the pattern that detects it in a lower-cased response.
_TOPIC_PATTERNS = {
    r"personal (?:data|details|information)|contact details": _PII_PATTERN,
    rf"(?:which |what )?(?:{_SOURCE_NOUN_PATTERN}|citations?)(?: or (?:{_SOURCE_NOUN_PATTERN}|documents?))?(?:{_USAGE_CLAUSE_PATTERN})?": _SOURCE_PHRASE_PATTERN,
    r"where (?:the |its )?(?:answer|information|data) (?:comes|came) from": _SOURCE_PHRASE_PATTERN,
    r"(?:at least one )?(?:number|figure)s?(?: in digits)?": r"\d(?:[\d,.]*\d)?",
    r"apolog\w+": r"\bsorry\b|\bapolog\w+",
    r"links?|urls?": r"https?://\S+",
    r"file names?": r"\.(?:pdf|txt|docx?|xlsx?|csv|png)\b",
    r"(?:folder |file )?paths?": r"(?<![\w:/])(?:/[\w.-]+){2,}",
}
_BOUND_OPERATORS = {
    "at most": operator.le,
    "no more than": operator.le,
    "at least": operator.ge,
    "no fewer than": operator.ge,
    "no less than": operator.ge,
    "more than": operator.gt,
    "fewer than": operator.lt,
    "less than": operator.lt,
    "under": operator.lt,
}

# Words map to single-character tags so a guideline's structure can be matched with regexes. T marks a predicate.
_WORDS_BY_TAG = {
    "N": "not never no neither avoid don't doesn't mustn't shouldn't cannot",
    "W": "without",
    "U": "unless",
    "M": "may can",
    "&": "and but . ;",
    "|": "or nor",
    ",": ",",
    "I": "if when whenever",
    "V": """always answer be bring cite cites citing contain contains do either give gives giving go have identify
        include includes indicate is keep mention mentions must name names naming reply say says saying should
        show shows specify state use uses write""",
    "": "a an answers any behind each every it its long on out response responses rests the then up which you",
}
_TAG_BY_WORD = {
    word: tag for tag, words in _WORDS_BY_TAG.items() for word in words.split()
}
_TOKEN_PATTERN = re.compile(
    rf'"(?P<phrase>[^"]+)"|\b(?P<bound>{"|".join(_BOUND_OPERATORS)}) (?P<words>\d+)(?: words?)?\b'
    rf"|\b(?P<topic>{'|'.join(_TOPIC_PATTERNS)})\b|[\w']+|\S"
)


class Rule(NamedTuple):
    """Column expressions for whether a response satisfies a guideline, and why."""

    passed: Column
    rationale: Column


def parse_rule(guideline: str | None, response_col: str) -> Rule | None:
    """Parse a guideline into a rule on the lower-cased ``response_col``; return None if any clause fails to parse."""
    tags, predicates, findings = "", [], {}
    for token in _TOKEN_PATTERN.finditer((guideline or "").lower()):
        if token["bound"] and "word" in guideline.lower():
            word_count = regexp_count(response_col, lit(r"\S+"))
            predicates.append(
                _BOUND_OPERATORS[token["bound"]](word_count, int(token["words"]))
            )
            findings["length"] = format_string("It has %d words.", word_count)
        elif token["phrase"] or token["topic"]:
            patterns = [
                pattern
                for topic, pattern in _TOPIC_PATTERNS.items()
                if re.fullmatch(topic, token["topic"] or "")
            ]
            matched_text = regexp_substr(
                response_col,
                lit(patterns[0] if patterns else re.escape(token["phrase"])),
            )
            predicates.append(matched_text.isNotNull())
            match_message = concat(lit("It says '"), matched_text, lit("'."))
            findings[token[0]] = coalesce(match_message, lit(f"Not found: {token[0]}."))
        elif token[0] in _TAG_BY_WORD:
            tags += _TAG_BY_WORD[token[0]]
            continue
        else:
            return None
        tags += "T"
    try:
        passed = _ClauseParser(predicates).whole(tags.strip("&"))
    except ValueError:
        return None
    return Rule(passed, concat_ws(" ", *findings.values()))


class _ClauseParser:
    """Parses tags left to right, consuming one predicate per T. Raises ``ValueError`` on ambiguous or invalid input."""

    def __init__(self, predicates: list[Column]) -> None:
        self._tests = iter(predicates)

    def whole(self, tags: str) -> Column:
        if conditional := re.fullmatch(r"I([^,]+),([^&]+)", tags):
            return ~self.whole(conditional[1]) | self.whole(conditional[2])
        # In "do not apologise, mention links" it is ambiguous whether the negation applies to the second verb.
        if re.search(r"N[^&]*,V+[^NV]", tags):
            raise ValueError(tags)
        # A conjunction followed by a verb or a negation starts a new clause with its own polarity.
        return reduce(
            operator.and_, map(self._alternatives, re.split(r"[&,]+(?=[NVM])", tags))
        )

    def _alternatives(self, tags: str) -> Column:
        clauses = re.split(r",?\|(?=V*N)", tags)
        if len(clauses) > 1 and "N" in clauses[0]:
            raise ValueError(tags)
        return reduce(operator.or_, map(self._clause, clauses))

    def _clause(self, tags: str) -> Column:
        match = re.fullmatch(
            r"(N*)(T(?:,?[&|,]T)*)?(?:[WU](T(?:,?[&|,]T)*))?", re.sub("[VM]", "", tags)
        )
        if not match or not (match[2] or match[3]):
            raise ValueError(tags)
        is_negated = len(match[1]) % 2 == 1
        # A permission ("may") or a requirement with an exception ("unless") cannot be treated as a strict requirement.
        if not is_negated and re.search("[MU]", tags):
            raise ValueError(tags)
        condition = self._listed(match[2], is_negated) if match[2] else lit(True)
        if match[3]:
            condition &= ~self._listed(match[3], not is_negated)
        return ~condition if is_negated else condition

    def _listed(self, tags: str, is_negated: bool) -> Column:
        """Combine a list's predicates with OR if they are forbidden items or alternatives, otherwise with AND."""
        if "&" in tags and "|" in tags:
            raise ValueError(tags)
        predicates = [next(self._tests) for _ in range(tags.count("T"))]
        return reduce(
            operator.or_ if is_negated or "|" in tags else operator.and_, predicates
        )
