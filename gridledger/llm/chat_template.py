"""The chat template: ``<turn>role``, a newline, the text, ``</turn>`` and a newline.

To prevent marker injection, the ``<`` of any marker inside a text or role is escaped as ``\\[``.
Backslashes are doubled, and newlines in a role are escaped as ``\\n``.
"""

import re

OPENING, CLOSING = "<turn>", "</turn>\n"

_ESCAPES = {"\\": "\\\\", "<": "\\[", "\n": "\\n"}
_UNESCAPES = {escaped: original for original, escaped in _ESCAPES.items()}
_UNSAFE_IN_TEXT = re.compile(r"\\|<(?=/?turn>)")
_UNSAFE_IN_ROLE = re.compile(_UNSAFE_IN_TEXT.pattern + r"|\n")
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"\\[\\\[n]")


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as a tuple of header, escaped text and closing marker."""
    return (
        f"{OPENING}{_escape(_UNSAFE_IN_ROLE, role)}\n",
        _escape(_UNSAFE_IN_TEXT, text),
        CLOSING,
    )


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into ``(role, text)`` pairs."""
    *turns, remainder = formatted.split(CLOSING)
    if remainder or not all(turn.startswith(OPENING) for turn in turns):
        raise ValueError("The text is not a sequence of whole turns")
    parts = (turn.removeprefix(OPENING).split("\n", 1) for turn in turns)
    return [(unescape(role), unescape(text)) for role, text in parts]


def unescape(escaped: str) -> str:
    """Unescape a role, a text, or a concatenation of them."""
    return _ESCAPE_SEQUENCE_PATTERN.sub(lambda match: _UNESCAPES[match[0]], escaped)


def _escape(pattern: re.Pattern, text: str) -> str:
    return pattern.sub(lambda match: _ESCAPES[match[0]], text)
