"""A chat template that delimits turns and escapes their text to prevent delimiter injection.

A control string in the text is escaped by inserting a backslash after its first character; an
already escaped one gets another backslash. Escaping is reversible and leaves other text unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, when

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

# Opening and closing delimiters per role. Any other role is written by name after ROLE_MARK.
ROLE_DELIMITERS = {
    SYSTEM: ("[SYS] ", " [/SYS]\n"),
    USER: ("[INST] ", " [/INST]\n"),
    ASSISTANT: ("[REPLY] ", " </s>\n"),
}
ROLE_MARK = "[ROLE] "
OTHER_MARKS = (" [TEXT] ", " [/TEXT]\n")

CONTROL_STRINGS = (
    *(
        delimiter.strip()
        for pair in (*ROLE_DELIMITERS.values(), OTHER_MARKS)
        for delimiter in pair
    ),
    ROLE_MARK.strip(),
    "<s>",
    "<|startoftext|>",
    "<|endoftext|>",
)

# Matches the first character of a control string, escaped or not. Valid in both Java and Python.
_CONTROL_PREFIX_PATTERN = "|".join(
    rf"{re.escape(text[0])}(?=\\*{re.escape(text[1:])})" for text in CONTROL_STRINGS
)
_ESCAPED_PREFIX_PATTERN = re.compile(rf"({_CONTROL_PREFIX_PATTERN})\\")
_KNOWN_TURN_PATTERNS = [
    f"{re.escape(prefix)}(?P<{role}>.*?){re.escape(suffix)}"
    for role, (prefix, suffix) in ROLE_DELIMITERS.items()
]
_OTHER_TURN_PATTERN = "{}(?P<role>.*?){}(?P<other>.*?){}".format(
    *map(re.escape, (ROLE_MARK, *OTHER_MARKS))
)
_TURN_PATTERN = re.compile(
    "|".join([*_KNOWN_TURN_PATTERNS, _OTHER_TURN_PATTERN]), re.DOTALL
)


def escape(text: Column) -> Column:
    """Escape every control string in a text column."""
    return regexp_replace(text, rf"(?=[<\[])(?:{_CONTROL_PREFIX_PATTERN})", r"$0\\")


def unescape(text: str) -> str:
    """Remove the backslashes added by :func:`escape`."""
    return _ESCAPED_PREFIX_PATTERN.sub(r"\1", text) if "\\" in text else text


def format_turn_parts(role: Column, text: Column) -> list[Column]:
    """Format a turn as ``opening``, escaped ``body`` and ``closing`` columns."""
    opening = closing = when(lit(False), "")
    for name, (prefix, suffix) in ROLE_DELIMITERS.items():
        opening = opening.when(role == name, prefix)
        closing = closing.when(role == name, suffix)
    custom_role_opening = concat(lit(ROLE_MARK), escape(role), lit(OTHER_MARKS[0]))
    return [
        opening.otherwise(custom_role_opening).alias("opening"),
        escape(text).alias("body"),
        closing.otherwise(OTHER_MARKS[1]).alias("closing"),
    ]


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted turns into unescaped ``(role, text)`` pairs."""
    turns, position = [], 0
    while position < len(formatted):
        turn_match = _TURN_PATTERN.match(formatted, position)
        if turn_match is None:
            raise ValueError(f"No turn starts at character {position}.")
        role = (
            turn_match.lastgroup
            if turn_match["role"] is None
            else unescape(turn_match["role"])
        )
        turns.append((role, unescape(turn_match[turn_match.lastgroup])))
        position = turn_match.end()
    return turns
