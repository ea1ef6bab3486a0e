"""Ready-made queries over a folder of tables.

Each query is a function ``(spark, tables_dir, **params) -> DataFrame`` that
reads ``<tables_dir>/<table>.parquet`` and runs one operator or job. Queries
that have an independent formulation in SQL keep it as a ``.sql`` file beside
their module; ``reference_sql(name)`` returns it.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this package (DuckDB dialect, tables as views)."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of every query with reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
