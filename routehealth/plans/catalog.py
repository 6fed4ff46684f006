"""Discovery of the available reports."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from routehealth.plans import (
    devices,
    network,
    plant,
    routes,
    streams,
    telemetry,
    traces,
)

Report = Callable[[SparkSession, str], DataFrame]


def discover_reports() -> dict[str, Report]:
    """Return every public function defined in the report modules, keyed by name."""
    return {
        name: function
        for module in (telemetry, devices, traces, routes, network, plant, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
