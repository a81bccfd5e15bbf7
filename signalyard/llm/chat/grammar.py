r"""Grammar, renderer and deterministic parser for the chat template.

    conversation = turn*
    turn         = "<|im_start|>" role "\n" text "<|im_end|>" "\n"

Roles and texts cannot contain raw control tokens, and roles cannot contain newlines. Both are backslash-escaped:
``<|\im_end|>`` decodes to ``<|im_end|>`` and ``<|\\im_end|>`` to ``<|\im_end|>``. In a role, ``\n`` decodes to a
newline and ``\\`` to a single backslash.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_CONTROL_NAME = r"(?:im_start|im_end|endoftext)\|>"
_CONTROL = re.compile(rf"<\|{_CONTROL_NAME}")
_ESCAPED = re.compile(rf"<\|\\(\\*{_CONTROL_NAME})")

# Level 0 escapes nothing, level 1 adds a backslash to control tokens, and level 2 also to those that look escaped.
_ESCAPE_LEVELS = (
    None,
    re.compile(rf"<\|({_CONTROL_NAME})"),
    re.compile(rf"<\|(\\*{_CONTROL_NAME})"),
)


class Turn(NamedTuple):
    """A single conversation message and its speaker role."""

    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A parsed turn and the ``[start, end)`` code point offsets of its text in the rendered string."""

    turn: Turn
    start: int
    end: int


class ChatSyntaxError(ValueError):
    """Raised when text does not match the chat grammar."""


def parse(rendered: str) -> Iterator[ParsedTurn]:
    """Parse turns in a single left-to-right pass. The first control token after a turn's start must be its end."""
    offset = 0
    while offset < len(rendered):
        role_start = offset + len(TURN_START)
        end_match = (
            _CONTROL.search(rendered, role_start)
            if rendered.startswith(TURN_START, offset)
            else None
        )
        end = end_match.start() if end_match else offset
        start = rendered.find("\n", role_start, end) + 1
        if not (start and rendered.startswith(TURN_END, end)):
            raise ChatSyntaxError(f"no whole turn starts at character {offset}")
        role = re.sub(
            r"\\([\\n])",
            lambda match: "\n" if match[1] == "n" else "\\",
            rendered[role_start : start - 1],
        )
        yield ParsedTurn(
            Turn(unescape(role), unescape(rendered[start:end])), start, end
        )
        offset = end + len(TURN_END)


def unescape(content: str) -> str:
    """Remove one level of control token escaping to restore the original text."""
    return _ESCAPED.sub(r"<|\1", content)


def render(turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn], int]:
    """Render turns losslessly, returning the text, its parsed turns and the number of escaped turns.

    Turns are first rendered unescaped. While the round trip fails, the escape level is raised for each turn that does
    not round-trip on its own, so content is changed only where it would be misparsed.
    """
    levels = [0] * len(turns)
    for _ in _ESCAPE_LEVELS:
        blocks = list(map(_render_turn, turns, levels))
        rendered = "".join(blocks)
        if (parsed := _parse_if_round_trips(rendered, turns)) is not None:
            return rendered, parsed, sum(map(bool, levels))
        levels = [
            level + (_parse_if_round_trips(block, [turn]) is None)
            for turn, block, level in zip(turns, blocks, levels)
        ]
    raise ChatSyntaxError("the turns do not come back even when they are fully escaped")


def _parse_if_round_trips(
    rendered: str, turns: Sequence[Turn]
) -> list[ParsedTurn] | None:
    try:
        parsed = list(parse(rendered))
    except ChatSyntaxError:
        return None
    return (
        parsed if [parsed_turn.turn for parsed_turn in parsed] == list(turns) else None
    )


def _render_turn(turn: Turn, level: int) -> str:
    role, text = turn
    if level:
        role, text = (_ESCAPE_LEVELS[level].sub(r"<|\\\1", content) for content in turn)
        role = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"{TURN_START}{role}\n{text}{TURN_END}"
