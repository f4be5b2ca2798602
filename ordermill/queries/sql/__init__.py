"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

The statements are not tuned for scale and share no code with the Spark jobs, so they serve as an
independent test oracle. A statement declares its dependencies with a line like
`-- uses: typed_orders`.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the named SQL statement with all of its dependencies."""
    return prepend_ctes(_read(name))


def prepend_ctes(sql: str) -> str:
    """Prepend the transitive dependencies of `sql` as common table expressions."""
    ctes: dict[str, str] = {}
    _collect_dependencies(sql, ctes)
    if not ctes:
        return sql
    definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})"


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    for names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in names.split(", "):
            body = _read(name)
            _collect_dependencies(body, ctes)
            ctes.setdefault(name, body)


def _read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
