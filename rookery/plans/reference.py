"""DuckDB statements of what the jobs return, used to test them.

``sql/landing_to_star.sql`` states the path from the landed tables to the star
schema independently of the Spark code; each ``sql/<job>.sql`` adds the final
SELECT of one job. Run a statement in DuckDB with the landed tables registered
as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
BASE = "landing_to_star"

#: Continuous jobs whose stored result equals a batch job's result.
SAME_RESULT_AS = {
}


def reference_names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted([p.stem for p in SQL_DIR.glob("*.sql") if p.stem != BASE] + list(SAME_RESULT_AS))


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    name = SAME_RESULT_AS.get(name, name)
    base = (SQL_DIR / f"{BASE}.sql").read_text()
    tail = (SQL_DIR / f"{name}.sql").read_text().lstrip()
    if tail[:4].upper() == "WITH":
        # The job's own definitions continue the shared list.
        tail = "," + tail[4:]
    return "WITH " + base + "\n" + tail
