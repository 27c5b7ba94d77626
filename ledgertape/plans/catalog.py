"""Look up the named queries and their SQL definitions."""

import inspect
from collections.abc import Callable
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame, SparkSession

from ledgertape.plans import (
    audits,
    dashboard,
    events,
    filings,
    fundamentals,
    loads,
    prices,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (loads, streams, prices, filings, fundamentals, events, dashboard, audits)
_SQL_DIR = files(__package__) / "sql"


def get_named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """Load the DuckDB statement for each query that has one. Statements read from views named after the tables."""
    return {
        name: render_sql(name)
        for name in get_named_queries()
        if (_SQL_DIR / f"{name}.sql").is_file()
    }


def render_sql(name: str) -> str:
    """Render a template from ``sql/`` or ``sql/shared/``, recursively replacing ``${other}`` with that file's SQL."""
    path = _SQL_DIR / f"{name}.sql"
    if not path.is_file():
        path = _SQL_DIR / "shared" / f"{name}.sql"
    template = Template(path.read_text(encoding="utf-8").strip())
    return template.substitute(
        {
            placeholder: render_sql(placeholder)
            for placeholder in template.get_identifiers()
        }
    )
