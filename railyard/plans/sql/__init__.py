"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each ``<name>.sql`` file is a query over one base view; ``reference_sql``
prepends the views it builds on as common table expressions, so the result
is one self-contained query over the raw tables ``ticket_sales``,
``station_codes`` and ``discount_rates``.  Tests run these queries in DuckDB
and compare them with the Spark jobs.

Placeholders: ``{WS}`` is the set of whitespace characters that a full strip
removes; ``{TOKENS}`` the whole values read as missing; ``{AS_OF}`` the
warehouse reference date.
"""

from __future__ import annotations

from importlib import resources

# Views that other queries build on, and what each builds on.
VIEWS = {
    "analysis_clean": [],
    "enrich_tickets": ["analysis_clean"],
    "bronze_tickets": [],
    "station_lookup": [],
    "silver_tickets": ["silver_kept"],
    "silver_kept": ["bronze_tickets", "station_lookup"],
}

# Whitespace characters (code points) removed by a full strip.
WHITESPACE_CODES = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760] + list(range(8192, 8203)) + [
    8232,
    8233,
    8239,
    8287,
    12288,
]
# Whole values read as missing by the analysis rules.
MISSING_TOKENS = ["", "None", "N/A", "n/a", "NA", "nan", "NaN", "NULL", "null", "<NA>"]
AS_OF = "2025-01-01"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _fill(sql: str) -> str:
    ws = " || ".join(f"chr({c})" for c in WHITESPACE_CODES)
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return sql.replace("{WS}", f"({ws})").replace("{TOKENS}", f"({tokens})").replace("{AS_OF}", f"DATE '{AS_OF}'")


def _needed(views: list[str]) -> list[str]:
    ordered: list[str] = []

    def visit(view: str) -> None:
        for dep in VIEWS[view]:
            visit(dep)
        if view not in ordered:
            ordered.append(view)

    for view in views:
        visit(view)
    return ordered


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and p.name[:-4] not in VIEWS
    )


def base_views(name: str) -> list[str]:
    """Views named in a query's first line: ``-- over: view[, view]``."""
    first = _text(name).splitlines()[0]
    if not first.startswith("-- over:"):
        return []
    return [v.strip() for v in first[len("-- over:") :].split(",") if v.strip()]


def reference_sql(name: str) -> str:
    """The complete DuckDB query for ``name`` over the raw tables."""
    body = _text(name) if name not in VIEWS else f"SELECT * FROM {name}"
    views = _needed(base_views(name) if name not in VIEWS else [name])
    if not views:
        return _fill(body)
    ctes = ",\n".join(f"{v} AS (\n{_text(v)}\n)" for v in views)
    return _fill(f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result")
