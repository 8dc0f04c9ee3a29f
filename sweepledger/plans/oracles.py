"""DuckDB SQL that states the result of the queries SQL can express.

Each ``sql/<query>.sql`` file runs over DuckDB views named after the
tables; the tests compare every such query with its SQL.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("sweepledger.plans").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
