"""Declarative validation rules: an error code, a failure condition and a human-readable message."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    create_map,
    expr,
    lit,
    size,
    transform,
    when,
)


class Rule(NamedTuple):
    """A validation rule that fails when the SQL condition `broken_when` is true. A null result passes."""

    code: str
    broken_when: str
    message: str


def failed_rule_codes(rules: Sequence[Rule], screens: Sequence[Rule] = ()) -> Column:
    """Return the codes of all failed rules, in rule order.

    `screens` are prechecks. The first one to fail short-circuits validation and becomes the row's only code.
    """
    code_exprs = ", ".join(
        f"IF({rule.broken_when}, '{rule.code}', '')" for rule in rules
    )
    errors_expr = f"array_remove(array({code_exprs}), '')"
    for precheck in reversed(screens):
        errors_expr = (
            f"IF({precheck.broken_when}, array('{precheck.code}'), {errors_expr})"
        )
    return expr(errors_expr)


def error_message_for(code: Column, rules: Iterable[Rule]) -> Column:
    """Look up the message for an error code."""
    messages = {rule.code: rule.message for rule in rules}
    return create_map(*(lit(text) for pair in messages.items() for text in pair))[code]


def error_text(codes: Column | str, rules: Iterable[Rule]) -> Column:
    """Concatenate the messages for an array of error codes into one line, or return null for an empty array."""
    messages = transform(codes, lambda code: error_message_for(code, rules))
    return when(size(codes) > 0, array_join(messages, "; "))
