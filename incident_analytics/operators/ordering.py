"""Shared orderings: largest total first, ties to the name first in binary order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def largest_first(total: str = "total_crimes", name: str = "bairro") -> list[Column]:
    """Sort keys: total descending (NULL totals last), then name ascending, NULL first."""
    return [F.col(total).desc_nulls_last(), F.col(name).asc_nulls_first()]


def largest_first_key(total: str = "total_crimes", *tie_breakers: str) -> Column:
    """A struct whose ascending order is ``largest_first``, for ``min_by``.

    ``min_by`` is a plain aggregate, so picking each group's leader this way
    is combined per task before any shuffle, instead of a window that moves
    and orders the whole group.
    """
    parts: list[Column] = [F.col(total).isNull(), F.lit(0) - F.col(total)]
    for name in tie_breakers:
        parts += [F.col(name).isNotNull(), F.col(name)]
    return F.struct(*parts)
