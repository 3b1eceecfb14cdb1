"""Reference implementations of the plans in DuckDB SQL over the exported tables.

The statements are not tuned for scale, which keeps them short enough to review manually. Tests
compare each plan with the statement of the same name. The session time zone must be UTC.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


def load_statements() -> dict[str, str]:
    """Load the reference SQL statements, keyed by plan name."""
    return {
        path.stem: expand_includes(path.read_text())
        for path in sorted(_SQL_FOLDER.glob("*.sql"))
    }


def expand_includes(statement: str) -> str:
    """Recursively replace each ``{{ name }}`` with the matching shared subquery or statement."""

    def resolve_include(match: re.Match) -> str:
        shared_path = _SQL_FOLDER / "shared" / f"{match[1]}.sql"
        path = shared_path if shared_path.exists() else _SQL_FOLDER / shared_path.name
        return f"({expand_includes(path.read_text())})"

    return _INCLUDE_PATTERN.sub(resolve_include, statement)
