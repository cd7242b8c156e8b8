"""Plan discovery and reference SQL lookup."""

import inspect
from collections.abc import Callable

from claimlake.plans import (
    analysis,
    bronze,
    claim_files,
    estimates,
    gold,
    lake,
    models,
    silver,
    streams,
    validation,
)

_PLAN_MODULES = (
    claim_files,
    validation,
    lake,
    models,
    bronze,
    silver,
    gold,
    analysis,
    estimates,
    streams,
)


def discover_plans() -> dict[str, Callable]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(plan: Callable) -> str | None:
    """Return the plan's DuckDB reference query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
