"""The report jobs: each public function of (spark, source_dir) returns one report."""

from importlib import resources as _resources


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what query ``name`` returns.

    The SQL reads the source tables as views named after them; tests compare
    each query with it.
    """
    return (_resources.files(__name__) / "sql" / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = _resources.files(__name__) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
