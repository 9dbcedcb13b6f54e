"""Reference SQL that specifies each query's expected result, in the DuckDB dialect.

The specs live in each package's ``sql`` directory and favour clarity over speed. The tests compare
every query with its spec. A ``$name`` placeholder refers to the statement in ``name.sql``.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_spec_names() -> set[str]:
    """Return the names of all SQL specs."""
    return set(_SQL_FILES)


def load_spec_sql(name: str) -> str:
    """Return the SQL of the named spec with all placeholders expanded."""
    return expand_sql(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Replace each ``$name`` placeholder in ``sql`` with that spec as a subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{load_spec_sql(name)})" for name in template.get_identifiers()}
    )
