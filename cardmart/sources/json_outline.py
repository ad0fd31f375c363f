"""Validate JSON text that has been split on commas into fragments, and locate a named top-level object.

Blocks of consecutive fragments can be validated independently. `compute_state_transitions` summarizes a block's effect
on open strings and brackets. Applying these in order gives the initial `ParserState` for each `JsonStructureParser`.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from enum import Enum, auto
from typing import NamedTuple

# JSON tokens as defined by RFC 8259.
WHITESPACE_PATTERN = r"[ \t\n\r]*+"
STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
SCALAR_PATTERN = rf"{STRING_PATTERN}|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
TOKEN_PATTERN = re.compile(rf"({SCALAR_PATTERN})|([^ \t\n\r])")
ESCAPE_PATTERN = re.compile(r"\\.")
DELIMITER_PATTERN = re.compile(r"[{}\[\]:,]")
CLOSING_BRACKETS = {"{": "}", "[": "]"}


class MalformedJsonError(ValueError):
    """Raised when the input is not a single, complete JSON value with the expected structure."""


class _ExpectedToken(Enum):
    VALUE = auto()
    NAME = auto()
    COLON = auto()
    COMMA = auto()


class ParserState(NamedTuple):
    """Bracket and string state between fragments. `mark` is the last bracket, colon or comma outside a string."""

    closers: str = ""
    in_string: bool = False
    mark: str = ""

    def after(self, transitions: list[dict]) -> ParserState:
        """Return the state after applying a block's `compute_state_transitions` result."""
        transition = transitions[self.in_string]
        still_open = self.closers[: max(len(self.closers) - transition["closed"], 0)]
        return ParserState(
            still_open + "".join(transition["opened"]),
            transition["in_string"],
            transition["mark"] or self.mark,
        )


def compute_state_transitions(pieces: Iterable[str]) -> list[dict]:
    """Return a block's two possible state transitions: first for starting outside a string, then inside one."""
    transitions = [
        {"closed": 0, "opened": [], "in_string": in_string, "mark": ""}
        for in_string in (False, True)
    ]
    for fragment in pieces:
        parts = ESCAPE_PATTERN.sub("", f",{fragment}").split('"')
        for transition in transitions:
            for delimiter in DELIMITER_PATTERN.findall(
                "".join(parts[transition["in_string"] :: 2])
            ):
                transition["mark"] = delimiter
                if delimiter in CLOSING_BRACKETS:
                    transition["opened"].append(CLOSING_BRACKETS[delimiter])
                elif delimiter in "}]" and transition["opened"]:
                    transition["opened"].pop()
                elif delimiter in "}]":
                    transition["closed"] += 1
            transition["in_string"] ^= len(parts) % 2 == 0
    return transitions


class JsonStructureParser:
    """Streaming parser that validates fragments in order, tracking open brackets instead of building the document.

    A run of complete `"name": scalar` fragments may be collapsed into one, since any number of them is valid
    wherever one is. `start` is the state before the first fragment, or None at the start of the document.
    """

    def __init__(self, member: str, start: ParserState | None = None):
        self._member = member
        self._closers: list[str] = []
        self._in_string = False
        self._due = _ExpectedToken.VALUE
        self._just_opened = False
        self._name = ""
        self._met_member = False
        self._borders: list[int] | None = None
        self._first_end: int | None = None
        self.first_entry: tuple[str, str] | None = None
        if start is not None:
            self._closers = list(start.closers)
            self._in_string = start.in_string
            in_key = (
                start.in_string and start.mark != ":" and start.closers.endswith("}")
            )
            self._due = _ExpectedToken.COLON if in_key else _ExpectedToken.COMMA

    @property
    def in_nested_object(self) -> bool:
        """Whether the next fragment starts in an object nested within a top-level member."""
        return len(self._closers) > 2 and self._closers[-1] == "}"

    def feed(self, position: int, fragment: str) -> None:
        """Parse the next fragment. `position` is the number of commas that precede it."""
        continues_string = self._in_string
        self._in_string ^= ESCAPE_PATTERN.sub("", fragment).count('"') % 2 == 1
        # When a string spans fragments, each part is quoted and validated separately. Only the first counts as a token.
        text = (
            '"' * continues_string
            + (f",{fragment}" if position else fragment)
            + ',"' * self._in_string
        )
        for token in TOKEN_PATTERN.finditer(text):
            is_scalar = token[1] is not None
            if not (
                is_scalar
                if continues_string
                else self._accept(token[0], is_scalar, position)
            ):
                raise MalformedJsonError(
                    f"unexpected {text[token.start() :][:30]!r} after comma {position}"
                )
            continues_string = False
        if not self._in_string and self._due is not _ExpectedToken.COMMA:
            raise MalformedJsonError(
                f"the text after comma {position} ends before its value does"
            )

    def summary(self) -> dict:
        """Return a JSON-serializable summary of this block for `extend`."""
        member = (
            {"borders": self._borders, "first_entry": self.first_entry}
            if self._met_member
            else None
        )
        end_state = {
            "closers": self._closers,
            "in_string": self._in_string,
            "due": self._due.name,
        }
        return {"member": member, "first_end": self._first_end, **end_state}

    def extend(self, summary: dict) -> None:
        """Merge the summary of the next block, which another parser has already validated."""
        if member := summary["member"]:
            self._borders, self.first_entry = member["borders"], member["first_entry"]
        elif self._in_member() and summary["first_end"] is not None:
            self._borders.append(summary["first_end"])
        self._closers, self._in_string, self._due = (
            summary["closers"],
            summary["in_string"],
            _ExpectedToken[summary["due"]],
        )

    def member_spans(self) -> list[tuple[int, int]]:
        """Return the (start, end] position ranges of the fragments that start inside the member.

        Call after all input is parsed. `first_entry` is excluded because it shares a fragment with the opening brace.
        """
        if self._closers or self._in_string or self._due is not _ExpectedToken.COMMA:
            raise MalformedJsonError("the text ends before its value does")
        if self._borders is None:
            raise MalformedJsonError(
                f"there is no top-level object named {self._member!r}"
            )
        return list(zip(self._borders[0::2], self._borders[1::2]))

    def _in_member(self) -> bool:
        return self._borders is not None and len(self._borders) == 1

    def _accept(self, token: str, is_scalar: bool, position: int) -> bool:
        """Consume one token, or return False if the JSON grammar does not allow it here."""
        closing_bracket = self._closers[-1] if self._closers else None
        if token == closing_bracket and (
            self._due is _ExpectedToken.COMMA or self._just_opened
        ):
            self._close(position)
        elif self._due is _ExpectedToken.COMMA and token == "," and closing_bracket:
            self._due = (
                _ExpectedToken.NAME if closing_bracket == "}" else _ExpectedToken.VALUE
            )
        elif self._due is _ExpectedToken.NAME and is_scalar and token[0] == '"':
            self._name, self._due = json.loads(token), _ExpectedToken.COLON
        elif self._due is _ExpectedToken.COLON and token == ":":
            self._due = _ExpectedToken.VALUE
        elif self._due is _ExpectedToken.VALUE and (
            is_scalar or token in CLOSING_BRACKETS
        ):
            self._start_value(token, position)
        else:
            return False
        self._just_opened = token in CLOSING_BRACKETS
        return True

    def _close(self, position: int) -> None:
        self._closers.pop()
        self._due = _ExpectedToken.COMMA
        if len(self._closers) == 1:
            # The first top-level member to close may have been opened in an earlier block.
            if self._first_end is None:
                self._first_end = position
            if self._in_member():
                self._borders.append(position)

    def _start_value(self, token: str, position: int) -> None:
        # For duplicate keys, keep the last value.
        if self._closers == ["}"] and self._name == self._member:
            self._met_member, self._borders, self.first_entry = (
                True,
                [position] if token == "{" else None,
                None,
            )
        elif self._in_member() and self.first_entry is None:
            self.first_entry = self._name, token
        if token in CLOSING_BRACKETS:
            self._closers.append(CLOSING_BRACKETS[token])
        self._due = {"{": _ExpectedToken.NAME, "[": _ExpectedToken.VALUE}.get(
            token, _ExpectedToken.COMMA
        )
