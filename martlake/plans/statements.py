"""SQL statements of query results, kept beside the operators as ``.sql`` files.

Each file ``martlake/operators/sql/<query>.sql`` states in plain SQL (DuckDB
dialect, over the raw tables as views under their own names) what the query of
the same name returns, leaving out run-time clocks. A statement whose first
line is ``-- over: retail_layers`` reads the silver and gold views of
``retail_layers.sql``, which is prefixed to it as a ``WITH`` list. Tests run
both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent.parent / "operators" / "sql"
LAYERS = "retail_layers"


def statements() -> dict[str, str]:
    """Query name → complete SQL text, for every query that has a statement."""
    layers = (SQL_DIR / f"{LAYERS}.sql").read_text()
    out = {}
    for p in sorted(SQL_DIR.glob("*.sql")):
        if p.stem == LAYERS:
            continue
        text = p.read_text()
        if text.startswith(f"-- over: {LAYERS}"):
            text = "WITH " + layers.strip() + "\n" + text.split("\n", 1)[1]
        out[p.stem] = text
    return out
