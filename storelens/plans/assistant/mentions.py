"""Track the phrases matched in a question and which of them the parser has consumed.

Every phrase must be consumed. A question with an unconsumed phrase is rejected, since ignoring the phrase would
silently answer a different question.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import count
from typing import NamedTuple

# Integers that can be interpreted as a year.
YEARS = range(1900, 2100)

# Mention kinds that only connect other phrases and do not need to be consumed.
_CONNECTOR_KINDS = (
    "filler",
    "which",
    "by",
    "from",
    "between",
    "or",
    "follow",
    "restart",
)


class UnanswerableQuestionError(Exception):
    """Raised when a question cannot be answered from the tables. The message gives the reason."""


class Mention(NamedTuple):
    """A matched phrase. ``meanings`` maps each candidate name to its stored value, if any."""

    kind: str
    phrase: str
    meanings: dict[str, str | None]

    @property
    def meaning(self) -> str:
        return next(iter(self.meanings), "")


class Mentions:
    """A question's mentions, indexed by position. Out-of-range positions return an empty mention."""

    def __init__(self, mentions: Iterable[Mapping]) -> None:
        self._mentions = [
            Mention(
                row["kind"],
                row["phrase"],
                {entry["name"]: entry["value"] for entry in row["meanings"]},
            )
            for row in mentions
        ]
        self.open = {
            pos
            for pos, mention in enumerate(self._mentions)
            if mention.kind not in _CONNECTOR_KINDS
        }

    def __getitem__(self, pos: int) -> Mention:
        return (
            self._mentions[pos]
            if 0 <= pos < len(self._mentions)
            else Mention("", "", {})
        )

    def says(self, *phrases: str) -> bool:
        return bool(self.places(*phrases))

    def places(self, *phrases: str) -> list[int]:
        return [
            pos
            for pos, mention in enumerate(self._mentions)
            if mention.phrase in phrases
        ]

    def find(self, *kinds: str) -> list[int]:
        return [
            pos for pos, mention in enumerate(self._mentions) if mention.kind in kinds
        ]

    def unused(self, *kinds: str) -> list[int]:
        return [pos for pos in self.find(*kinds) if pos in self.open]

    def use(self, *positions: int) -> None:
        self.open -= set(positions)

    def take(self, *kinds: str) -> list[int]:
        positions = self.unused(*kinds)
        self.use(*positions)
        return positions

    def take_sequence(self, *kinds: str) -> list[int]:
        starts = [
            pos
            for pos in self.unused(kinds[0])
            if all(self[pos + i].kind == kind for i, kind in enumerate(kinds))
        ]
        self.use(*(pos + offset for pos in starts for offset in range(len(kinds))))
        return starts

    def before(self, pos: int, *skip_phrases: str) -> int:
        """Return the position of the nearest preceding mention that is not in ``skip_phrases``."""
        return next(
            i
            for i in range(pos - 1, min(pos, 0) - 2, -1)
            if self[i].phrase not in skip_phrases
        )

    def after(self, pos: int, *skip_phrases: str) -> int:
        return next(i for i in count(pos + 1) if self[i].phrase not in skip_phrases)

    def is_row_count(self, pos: int) -> bool:
        """Check if the number at ``pos`` is a row limit ("top 2000", "the 2000 best"), not a year ("2024 top brands")."""
        ranking_kinds = ("highest", "lowest", "best selling")
        is_leading_limit = self[pos + 1].kind in ranking_kinds and (
            int(self[pos].phrase) not in YEARS or self[pos - 1].phrase == "the"
        )
        return (
            self[pos - 1].kind in (*ranking_kinds, "first")
            or self[pos + 1].kind == "rows"
            or is_leading_limit
        )

    def require_all_used(self) -> None:
        if self.open:
            raise UnanswerableQuestionError(
                f"I do not know what '{self[min(self.open)].phrase}' means here"
            )
