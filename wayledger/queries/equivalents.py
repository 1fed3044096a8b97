"""DuckDB statements that return the same rows as the queries, for testing them independently.

Each file in ``sql/`` contains one SELECT and is named after its result. A statement can reference
another file by name, and that dependency is prepended as a common table expression (CTE).
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_equivalent_sql(name: str) -> bool:
    """Return whether a SQL file exists for ``name``."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_equivalent_sql(name: str) -> str:
    """Return the full SQL for query ``name``. It expects views named after the dataset's tables."""
    statements, dependencies, pending = {}, {}, [name]
    while pending:
        cte_name = pending.pop()
        statements[cte_name] = (_SQL_DIR / f"{cte_name}.sql").read_text(
            encoding="utf-8"
        )
        references = dict.fromkeys(
            re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[cte_name])
        )
        dependencies[cte_name] = [ref for ref in references if has_equivalent_sql(ref)]
        pending += [dep for dep in dependencies[cte_name] if dep not in statements]
    order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{statements[cte_name]})" for cte_name in order
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
