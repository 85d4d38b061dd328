"""Reference SQL for DuckDB, one ``.sql`` file per query in ``plans/sql``.

The files state what a query returns in plain SQL over the source tables
(registered as views under their table names). A file whose first line is
``-- uses: star`` is a query over the star schema and gets the shared
``_star.sql`` common table expressions (the fact lines and dimension
attributes rebuilt from the source) in front of it. Tests run the SQL in
DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
STAR_MARK = "-- uses: star"


def reference_queries() -> dict[str, str]:
    """Query name -> complete DuckDB SQL text."""
    if not SQL_DIR.is_dir():
        return {}
    star = (SQL_DIR / "_star.sql").read_text()
    out = {}
    for p in sorted(SQL_DIR.glob("*.sql")):
        if p.stem.startswith("_"):
            continue
        text = p.read_text()
        if text.startswith(STAR_MARK):
            text = star + "\n" + text[len(STAR_MARK):].lstrip("\n")
        out[p.stem] = text
    return out
