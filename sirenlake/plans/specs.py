"""Load the SQL specifications stored alongside the queries.

A SQL file can reference another as ``$name``, which is inlined as a subquery.
"""

from pathlib import Path
from string import Template

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_spec(name: str) -> bool:
    return name in _FILES


def spec_sql(name: str) -> str:
    """Render the named specification as a self-contained SQL statement over the input tables."""
    template = Template(_FILES[name].read_text(encoding="utf-8"))
    subqueries = {ref: f"(\n{spec_sql(ref)})" for ref in template.get_identifiers()}
    return template.substitute(subqueries)
