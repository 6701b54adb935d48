"""Reference implementations of selected jobs, written in plain DuckDB SQL over the input tables.

The statements are for documentation and tests. They compare every pair of rows, so they suit only small tables.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, recursively replacing each ``${other}`` with the statement ``other`` as a subquery."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match.group(1))})", template
    )
