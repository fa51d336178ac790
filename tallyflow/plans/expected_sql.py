"""Load the DuckDB reference queries that define each job's expected result independently of Spark."""

from importlib import resources
from string import Template


def load_sql(name: str) -> str:
    """Load ``<name>.sql`` from the subpackage containing it, expanding ``${other}`` placeholders into subqueries."""
    for subpackage in resources.files(__package__).iterdir():
        sql_file = subpackage / f"{name}.sql"
        if subpackage.is_dir() and sql_file.is_file():
            return Template(sql_file.read_text("utf-8")).safe_substitute(
                _SubqueryResolver()
            )
    raise FileNotFoundError(f"There is no {name}.sql.")


class _SubqueryResolver(dict):
    def __missing__(self, name: str) -> str:
        return f"(\n{load_sql(name)})"
