"""Reference implementations of the jobs, in plain DuckDB SQL over the same tables.

The queries favor clarity over scalability and share no code with the jobs, so tests can use them
to verify job output independently. In ``sql/<name>.sql``, the placeholder ``$other`` expands to
``sql/other.sql`` as a subquery.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"


def has_cross_check(name: str) -> bool:
    """Return whether the job has a reference query. Approximate and model-based jobs do not."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def cross_check_sql(name: str) -> str:
    """Load the named reference query with all placeholders expanded."""
    return expand_query_references(
        (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_query_references(query: str) -> str:
    """Recursively replace each ``$name`` placeholder with the corresponding subquery."""
    template = Template(query)
    subqueries = {
        name: f"({cross_check_sql(name)})" for name in template.get_identifiers()
    }
    return template.substitute(subqueries)
