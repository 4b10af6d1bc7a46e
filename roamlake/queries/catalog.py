"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roamlake.queries import (
    estimates,
    friends,
    lake,
    marts,
    network,
    predictions,
    streams,
    travel,
    users,
    zones,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        marts,
        lake,
        users,
        zones,
        travel,
        friends,
        network,
        estimates,
        predictions,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
