"""Reference SQL definitions of the reports under the default configuration.

Each statement is stored in a ``sql`` folder next to the code it describes, is written for DuckDB, and favours
readability over scalability. The tests validate the Spark plans against them. A statement declares its
dependencies on other statements in a ``-- uses:`` line.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def _load_statements() -> Mapping[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def build_standalone_sql(statement: str) -> str:
    """Prepend the transitive dependencies of ``statement`` as CTEs, so that it needs only the input tables."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_DIRECTIVE.findall(sql))):
            if name not in dependencies:
                collect_dependencies(_load_statements()[name])
                dependencies[name] = _load_statements()[name]

    collect_dependencies(statement)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if dependencies else statement
    )


def has_definition(name: str) -> bool:
    return name in _load_statements()


def get_sql_definition(name: str) -> str:
    """Return the standalone SQL for the report ``name``."""
    return build_standalone_sql(_load_statements()[name])
