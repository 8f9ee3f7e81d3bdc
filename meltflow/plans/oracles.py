"""Reference SQL stating what some jobs return.

Each ``sql/<job>.sql`` file is DuckDB SQL over the input tables registered as
views under their own names.  The queries are literal joins, so they check
the pre-aggregated Spark plans independently.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    folder = resources.files("meltflow.plans").joinpath("sql")
    return {
        p.name[: -len(".sql")]: p.read_text()
        for p in sorted(folder.iterdir(), key=lambda p: p.name)
        if p.name.endswith(".sql")
    }
