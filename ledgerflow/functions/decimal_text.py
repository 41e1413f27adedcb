"""Decimal values as plain text.

Two spellings are used by the strategy records:

* ``plain_text``: no exponent, and as many fraction digits as the written scale
  (``1.50`` -> ``"1.50"``, ``1E+2`` -> ``"100"``, ``0E-18`` -> 18 zeros). A
  difference takes the largest scale of its operands.
* ``stripped_text``: no exponent and no trailing fraction zeros
  (``100.00`` -> ``"100"``, ``250.500`` -> ``"250.5"``).

Both start from ``format_number`` with a fixed pattern, which formats the exact
decimal (no floating point, no grouping, independent of ANSI mode), and only cut
characters from its 18-place text. The helpers take SQL text of the operand
columns and return SQL text.
"""

from __future__ import annotations

_EIGHTEEN_PLACES = "'0.000000000000000000'"
_UP_TO_EIGHTEEN_PLACES = "'0.##################'"


def stripped_text_sql(value: str) -> str:
    """Plain text without trailing fraction zeros; zero is ``"0"``."""
    return f"format_number({value}, {_UP_TO_EIGHTEEN_PLACES})"


def fixed_text_sql(value: str) -> str:
    """Exact plain text with exactly 18 fraction digits (the input of :func:`plain_text_sql`)."""
    return f"format_number({value}, {_EIGHTEEN_PLACES})"


def plain_text_sql(fixed: str, scale: str) -> str:
    """Plain text with ``max(0, scale)`` fraction digits, cut from the 18-place text
    ``fixed`` of :func:`fixed_text_sql` (format it once, in an earlier projection).

    The scale is never taken below what the exact value needs, so a scale that
    could not be read from the written form never truncates a digit.
    """
    fraction = f"substring_index({fixed}, '.', -1)"
    needed = f"length(trim(TRAILING '0' FROM {fraction}))"
    digits = f"greatest(coalesce({scale}, 0), {needed}, 0)"
    head = f"substring_index({fixed}, '.', 1)"
    cut = f"CASE WHEN {digits} <= 18 THEN left({fraction}, {digits}) ELSE rpad({fraction}, {digits}, '0') END"
    return f"CASE WHEN {fixed} IS NULL THEN NULL WHEN {digits} = 0 THEN {head} ELSE concat({head}, '.', {cut}) END"


def max_scale_sql(*scales: str) -> str:
    """Scale of a sum or difference: the largest operand scale (nulls as 0)."""
    return "greatest(" + ", ".join(f"coalesce({s}, 0)" for s in scales) + ")"
