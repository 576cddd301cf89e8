"""Single-node reference SQL that the tests use to verify each query's result.

Each statement is stored in the ``sql`` directory next to its query's module. It targets DuckDB with
the UTC time zone and one view per dataset. ``{{name}}`` includes a fragment from ``sources/sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_FRAGMENTS_DIR = Path(__file__).parent / "sources" / "sql"


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the reference SQL for ``query``, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_sql_template(path) if path.exists() else None


def _expand_sql_template(path: Path) -> str:
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _expand_sql_template(_SQL_FRAGMENTS_DIR / f"{match[1]}.sql"),
        template,
    )
