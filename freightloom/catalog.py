"""Job registry and the reference SQL that defines each job's expected output."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from pkgutil import walk_packages
from types import ModuleType

from pyspark.sql import DataFrame

from freightloom import plans, streaming

Job = Callable[..., DataFrame]

_PREFIX = "run_"


def get_jobs() -> dict[str, Job]:
    """Return all ``run_<name>(spark, data_dir, ...)`` star schema jobs, keyed by ``<name>``."""
    modules = (
        import_module(module.name)
        for package in (plans, streaming)
        for module in walk_packages(package.__path__, f"{package.__name__}.")
    )
    return discover_jobs(*modules)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the ``run_<name>`` functions in the given modules, keyed by ``<name>``."""
    return {
        name.removeprefix(_PREFIX): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.startswith(_PREFIX)
    }


def load_reference_sql(name: str) -> str | None:
    """Load the DuckDB query in ``<name>.sql``, or return None if the job has no SQL equivalent.

    Reference queries favour clear correctness over speed and share no code with the jobs.
    A ``${other}`` placeholder expands to the query in ``other.sql``.
    """
    path = next(Path(__file__).parent.rglob(f"{name}.sql"), None)
    if path is None:
        return None
    statement = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"({load_reference_sql(match[1])})", statement
    )
