"""Brute-force reference implementations of the jobs in DuckDB SQL, used as test oracles.

A SQL file can reference another by name, like a table. `$name` expands to the text of `_name.sql`.
"""

import re
from pathlib import Path
from string import Template

_FOLDER = Path(__file__).parent


def _render_template(name: str) -> str:
    template = Template((_FOLDER / f"{name}.sql").read_text(encoding="utf-8"))
    return template.substitute(
        {key: _render_template(f"_{key}") for key in template.get_identifiers()}
    )


def build_statement(name: str) -> str:
    """Build the named query as one statement over the input tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        query = _render_template(relation)
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if source not in ctes and (_FOLDER / f"{source}.sql").exists():
                add_cte(source)
        ctes[relation] = f"{relation} AS (\n{query})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
