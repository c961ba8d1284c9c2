"""Every job and report as a function of a session and a dataset folder.

A dataset holds one Parquet table for each service log, set of raw files and typed table; see
:mod:`stridelake.sources.datasets`. It is only read. Jobs that write do so in a temporary lake, and
return what they read back from it.

Where SQL can state a query's result, ``sql/{name}.sql`` does so plainly, for DuckDB and with no
regard for scale. The tests hold each query to it.
"""

from importlib.resources import files

_RAW_LAYER_MARKER = "-- Uses the subqueries of raw_layer.sql.\n"


def expected_sql(package: str = __name__) -> dict[str, str]:
    """The complete DuckDB statement of each query that has one, by the name of the query."""
    raw_layer = (files(__name__) / "raw_layer.sql").read_text("utf-8")
    statements = {}
    for entry in (files(package) / "sql").iterdir():
        statement = entry.read_text("utf-8")
        if statement.startswith(_RAW_LAYER_MARKER):
            statement = f"WITH\n{raw_layer}SELECT * FROM (\n{statement})"
        statements[entry.name.removesuffix(".sql")] = statement
    return statements
