"""The ChatML template as column expressions, with escaping to prevent text from injecting turn markers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    instr,
    lit,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Every special token begins with "<|". Escape ampersands first so the escaping is reversible.
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))


def _escape_text(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for raw, escaped in escapes:
        text = replace(text, lit(raw), lit(escaped))
    return text


def unescape_text(text: Column) -> Column:
    """Restore an escaped role or text to its original value."""
    return _escape_text(
        text, tuple((escaped, raw) for raw, escaped in reversed(_ROLE_ESCAPES))
    )


def format_turn_header(role: Column) -> Column:
    return concat(lit(TURN_START), _escape_text(role, _ROLE_ESCAPES), lit("\n"))


def format_turn_body(text: Column) -> Column:
    return _escape_text(text, _TEXT_ESCAPES)


def parse_turns(formatted: Column) -> Column:
    """Parse ChatML-formatted text into an array of (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        line_end = instr(turn, "\n")
        role = substr(substring_index(turn, "\n", 1), lit(len(TURN_START) + 1))
        return struct(
            unescape_text(role).alias("role"),
            unescape_text(substr(turn, line_end + 1)).alias("text"),
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )
