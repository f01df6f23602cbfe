"""Reference DuckDB queries that cross-check selected corpus jobs using the same input tables."""

from importlib.resources import files


def corpus_sql(job: str) -> str:
    """Load the reference SQL query for a job."""
    return (files("tieout.llm") / "sql" / f"{job}.sql").read_text()
