"""Plain SQL definitions of the queries, for validating results in a second engine (DuckDB dialect).

Each query is defined in a ``.sql`` file of the same name, next to its code. Definitions can be composed:

* a ``-- uses: a, b`` line includes other definitions as CTEs;
* ``definition(a)`` inlines a definition as a subquery, so it sees inputs that the file has overridden;
* the ``_SQL_MACROS`` below may be applied to a column.
"""

import re
from functools import cache
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{3})?)?"
)
_SQL_MACROS = {
    "valid_time": f"if(regexp_full_match($, '{_TIMESTAMP_PATTERN}') AND $ NOT LIKE '0000%', try_cast($ AS TIMESTAMP), NULL)",
    "group_of": "split_part($, ':', 1)",
    "account_of": "regexp_replace($, '^[^:]*:?', '')",
    "ascii_upper": f"translate($, '{ascii_lowercase}', '{ascii_uppercase}')",
    "ascii_lower": f"translate($, '{ascii_uppercase}', '{ascii_lowercase}')",
}
_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)
_MACRO_CALL_PATTERN = re.compile(rf"\b(definition|{'|'.join(_SQL_MACROS)})\(([\w.]+)\)")


def sql_definition(name: str) -> str:
    """Return a self-contained SQL statement that computes the query ``name`` from the stored tables."""
    return expand_sql(_load_sql_files()[name])


def expand_sql(statement: str) -> str:
    """Expand all definitions and macros referenced by ``statement``."""
    ctes = [
        f"{name} AS (\n{_load_sql_files()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(statement))
    ]
    if ctes:
        statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
    return _MACRO_CALL_PATTERN.sub(_expand_macro, _USES_PATTERN.sub("", statement))


def _expand_macro(call: re.Match) -> str:
    name, argument = call.groups()
    return (
        f"(\n{sql_definition(argument)})"
        if name == "definition"
        else _SQL_MACROS[name].replace("$", argument)
    )


def _resolve_dependencies(statement: str) -> list[str]:
    direct_deps = [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_sql_files()[name]), name)
    ]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
