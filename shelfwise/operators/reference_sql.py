"""Independent DuckDB statements of what several jobs return, used to test
the Spark jobs against a second engine over the same Bronze tables.

Each ``sql/<job>.sql`` file holds the final SELECT of one job; the shared
``sql/_star.sql`` prelude defines the conformed, deduplicated and modelled
tables as common table expressions, so every statement is self-contained
once joined to it.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "shelfwise.operators"
LATEST_SALE = "SELECT CAST(max(sale_date) AS DATE) FROM fact_sales"
# Jobs whose default report date is the latest calendar date with a sale.
BY_CALENDAR = ["period_comparison_by_store", "period_comparison_by_attributes", "change_bands", "store_scorecard",
               "revenue_by_weekday", "regional_scorecard", "margin_change_drivers"]


def _read(name: str) -> str:
    return resources.files(_PACKAGE).joinpath("sql", name).read_text(encoding="utf-8")


def with_prelude(body: str) -> str:
    """Join a job's statement to the shared prelude. A body either goes on
    with more common table expressions or is the final SELECT that ends the
    prelude's WITH list."""
    prelude = _read("_star.sql").strip()
    body = body.strip()
    head = prelude if not body.upper().startswith("SELECT") else prelude.rstrip(",")
    return f"{head}\n{body}"


def sql_files(folder) -> dict[str, str]:
    """Statements of every ``<job>.sql`` in ``folder`` joined to the prelude."""
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        name = entry.name
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[:-4]] = with_prelude(entry.read_text(encoding="utf-8"))
    return out


def reference_sql() -> dict[str, str]:
    """Job name -> complete DuckDB SQL (prelude plus the job's SELECT)."""
    found = sql_files(resources.files(_PACKAGE).joinpath("sql"))
    for name in BY_CALENDAR:
        found[name] = found[name].replace(LATEST_SALE, f"{LATEST_SALE} WHERE date_key IN (SELECT date_key FROM dim_date)")
    return found
