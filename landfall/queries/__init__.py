"""Predefined queries over an export folder (see `landfall.sources.exports`).

Each is called as ``query(spark, export_dir)`` and returns a DataFrame. Queries that write tables
also accept a `database`, which defaults to a new one in the cluster's shared work folder.

Where a query can be expressed in plain SQL, a ``.sql`` file of the same name holds a DuckDB
reference implementation that uses the exports as tables. The tests check that the results match.
"""

from importlib import resources


def read_query_sql(name: str) -> str:
    """Return the reference SQL for the named query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
