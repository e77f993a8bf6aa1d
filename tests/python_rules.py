"""Plain-Python statements of rules the library implements in Spark, for tests."""

from __future__ import annotations

import re
from decimal import Decimal

_NUMBER = re.compile(r"[+-]?([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?")
_SPACES = " \t\n\r\x0b\x0c"


def python_whole_number(text):
    """The whole-number rule written directly with Python decimals."""
    if text is None:
        return None
    t = text.strip(_SPACES)
    m = _NUMBER.fullmatch(t)
    if not m or not (m.group(1) or m.group(2)):
        return None
    value = Decimal(t)
    if value.is_zero():
        return 0
    if value != value.to_integral_value():
        return None
    if value.adjusted() > 19:
        return None
    n = int(value)
    return n if -(2**63) <= n < 2**63 else None
