"""Reference DuckDB SQL queries for the jobs. Tests compare each job's output with its reference query.

Each file contains one SELECT and is named after its result. A ``-- uses: a, b`` directive makes ``a.sql`` and
``b.sql`` available to the query as CTEs with those names.
"""

import re
from importlib import resources

USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in USES_DIRECTIVE_PATTERN.findall(_text(name))
        for dep in line.split(", ")
    ]
    return [
        *(
            resolved_dep
            for dep in direct_deps
            for resolved_dep in _resolve_dependencies(dep)
        ),
        name,
    ]


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_text(cte)})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
