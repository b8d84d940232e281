"""DuckDB SQL stating what the loader, totals, calendar, monitoring and profile
jobs return, over the line tables registered as views under their names.

The statements are written the direct way (re-joining records and
de-duplicating, one CTE per typed feed) so that they check the jobs' plans
independently.  Each query's SQL lives in ``sql/<query>.sql`` and is prefixed
with the shared typed-feed CTEs.
"""

from __future__ import annotations

from importlib import resources

PREFIX_FILES = ("typed_feeds.sql", "logical_days.sql", "profile_views.sql", "panel_views.sql")


def _read(name: str) -> str:
    return resources.files("simwatch.plans").joinpath("sql", name).read_text(encoding="utf-8")


def available() -> list[str]:
    names = []
    for entry in resources.files("simwatch.plans").joinpath("sql").iterdir():
        n = entry.name
        if n.endswith(".sql") and n not in PREFIX_FILES:
            names.append(n[:-4])
    return sorted(names)


def shared_ctes() -> str:
    """The typed-feed, calendar, profile and panel CTEs every statement starts with."""
    return "".join(_read(p) for p in PREFIX_FILES)


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for one job."""
    return shared_ctes() + "\n" + _read(f"{name}.sql")
