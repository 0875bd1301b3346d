"""ChatML rendering and parsing, with reversible escaping of special tokens in message text.

A turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Escaping
adds a backslash between any ``<`` and ``|`` separated by zero or more backslashes, so message text
cannot open or close a turn. Roles are percent-encoded.
"""

from __future__ import annotations

import re
from typing import NamedTuple
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Per-turn overhead: two markers and two newlines.
TOKENS_AROUND_TURN = 4


class Turn(NamedTuple):
    """The role and message text of one conversation turn."""

    role: str
    text: str


def escape(turn: Turn) -> Turn:
    """Escape a turn's role and text for use in the template."""
    return Turn(quote(turn.role), re.sub(r"<(\\*+)\|", r"<\\\1|", turn.text))


def unescape(text: str) -> str:
    """Restore escaped text to its original form."""
    return re.sub(r"<\\(\\*+)\|", r"<\1|", text)


def render(escaped_turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Return the ChatML string and the start and end offsets of each turn's text within it."""
    parts, text_spans, offset = [], [], 0
    for role, text in escaped_turns:
        header = f"{TURN_START}{role}\n"
        parts += [header, text, TURN_END]
        text_spans.append((offset + len(header), offset + len(header) + len(text)))
        offset = text_spans[-1][1] + len(TURN_END)
    return "".join(parts), text_spans


def parse(formatted: str) -> list[Turn]:
    """Parse a ChatML string into unescaped turns."""
    bodies = (turn.removeprefix(TURN_START) for turn in formatted.split(TURN_END)[:-1])
    parts = (body.split("\n", 1) for body in bodies)
    return [Turn(unquote(role), unescape(text)) for role, text in parts]
