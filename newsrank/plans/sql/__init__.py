"""DuckDB statements that state what some jobs return, over views named
``gkg``, ``gkg_segments`` and ``sources``.  The test suite runs each one next
to its job and compares the results."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, one ``<job>.sql`` file per job."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
