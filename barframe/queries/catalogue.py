"""Look up queries and their SQL definitions by name."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_ROOT = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query subpackages, keyed by name."""
    subpackages = [
        importlib.import_module(f"{__package__}.{module_info.name}")
        for module_info in pkgutil.iter_modules([str(_ROOT)])
        if module_info.ispkg
    ]
    return {
        name: function
        for subpackage in subpackages
        for name, function in inspect.getmembers(subpackage, inspect.isfunction)
        if function.__module__ == subpackage.__name__ and not name.startswith("_")
    }


def has_sql_definition(name: str) -> bool:
    """Return whether a ``.sql`` file with the given name exists."""
    return any(_ROOT.glob(f"*/{name}.sql"))


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition as a single statement over the input tables.

    A file can use ``${other}`` in place of a table to include another definition as a subquery.
    """
    (path,) = _ROOT.glob(f"*/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
