"""Reference SQL implementations of the jobs (DuckDB dialect), used by tests to verify results.

``sql/<job>.sql`` reads the dataset's tables by name. A ``$name`` placeholder expands to the common
table expressions in ``sql/shared/<name>.sql``.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_sql_statements(sql_dir: Path = SQL_FOLDER) -> dict[str, str]:
    """Return the fully expanded statement for each SQL file in ``sql_dir``, keyed by job name."""
    return {
        path.stem: _expand_sql_includes(path) for path in sorted(sql_dir.glob("*.sql"))
    }


def _expand_sql_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$(\w+)",
        lambda match: _expand_sql_includes(SQL_FOLDER / "shared" / f"{match[1]}.sql"),
        sql,
    )
