"""Reference SQL for the bundled jobs, for checking them against another engine.

Each ``<job>.sql`` file beside the operator or plan that implements the job
states in plain SQL (DuckDB dialect) what that job returns over the tables
registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("operators", "plans", "streaming")


def reference_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every job that has reference SQL."""
    out: dict[str, str] = {}
    root = resources.files(__package__)
    for package in _PACKAGES:
        for entry in sorted(root.joinpath(package).iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
