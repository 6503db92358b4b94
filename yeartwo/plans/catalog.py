"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from yeartwo.plans import (
    academics,
    feedback,
    modeling,
    monitoring,
    outreach,
    quality,
    retention,
    risk,
    sentiment,
    topics,
    views,
)

_MODULES = (
    retention,
    academics,
    feedback,
    views,
    quality,
    risk,
    outreach,
    monitoring,
    modeling,
    sentiment,
    topics,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the plan modules' public functions whose first parameters are ``spark`` and ``folder``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
