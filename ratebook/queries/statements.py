"""Independent reference implementations of the queries in DuckDB SQL.

Each statement is a `sql/<query>.sql` file that starts with SELECT or WITH. It may use the shared
CTEs in `terms.sql`, which are prepended to it. The statements are test-only and are not installed.
"""

from pathlib import Path
from types import ModuleType


def _prepend_shared_ctes(statement: str) -> str:
    shared_ctes = Path(__file__).with_name("terms.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}\nSELECT * FROM (\n{statement})"


def load_sql_statements(module: ModuleType, with_terms: bool = True) -> dict[str, str]:
    """Load the statements from the `sql` directory next to a module, keyed by query name."""
    files = sorted(Path(module.__file__).with_name("sql").glob("*.sql"))
    statements = {file.stem: file.read_text(encoding="utf-8") for file in files}
    return {
        name: _prepend_shared_ctes(sql) if with_terms else sql
        for name, sql in statements.items()
    }
