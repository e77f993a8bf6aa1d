"""Column-name normalisation to lower snake case."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Letters and digits of any alphabet.
_PART = re.compile(r"[^\W_]+")


def normalize_name(name: str) -> str:
    """The name's runs of letters and digits, lower-cased and joined by ``_``.

    Accents stay (``Mês``) and camel case is not split (``TotalCrimes`` ->
    ``totalcrimes``).
    """
    return "_".join(_PART.findall(name.lower()))


def normalized_names(columns: Sequence[str]) -> list[str]:
    """Normalised names of ``columns``; fails on empty or colliding results."""
    names = [normalize_name(c) for c in columns]
    empty = [orig for orig, new in zip(columns, names) if not new]
    if empty:
        raise ValueError(f"column names that normalise to nothing: {empty!r}")
    seen: dict[str, list[str]] = {}
    for orig, new in zip(columns, names):
        seen.setdefault(new, []).append(orig)
    clashes = {new: origs for new, origs in seen.items() if len(origs) > 1}
    if clashes:
        detail = "; ".join(f"{origs!r} -> {new!r}" for new, origs in clashes.items())
        raise ValueError(f"column names collide after normalisation: {detail}")
    return names


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name; rows are untouched, no job runs."""
    return df.toDF(*normalized_names(df.columns))
