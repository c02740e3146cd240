"""Reference implementations of the jobs, as plain DuckDB SQL over the input tables.

The queries favour readability over scalability, and the tests compare each job's output with that of
its reference query. A SQL file declares its dependencies in comments such as
``-- uses: clean_sales, latest_stock``.
"""

from __future__ import annotations

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def has_equivalent_sql(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def equivalent_sql(name: str) -> str:
    """Return the named query as self-contained SQL, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    lines = (
        files(__name__)
        .joinpath(f"{name}.sql")
        .read_text(encoding="utf-8")
        .splitlines(keepends=True)
    )
    for line in lines:
        if line.startswith(_DEPENDENCY_PREFIX):
            for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                _collect_ctes(dependency.strip(), ctes)
    ctes.setdefault(name, "".join(line for line in lines if not line.startswith("--")))
