"""Reference SQL (DuckDB dialect) stating what jobs return, for tests."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL over views named after the tables."""
    out = {}
    prelude_path = SQL_DIR / "split_features.sql"
    prelude = prelude_path.read_text() if prelude_path.exists() else ""
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name == "split_features.sql":
            continue
        text = path.read_text()
        if text.lstrip().upper().startswith("-- USES SPLIT_FEATURES"):
            text = prelude.rstrip().rstrip(",") + "\n" + text
        out[path.stem] = text
    return out
