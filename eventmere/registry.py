"""Discover the library's jobs and built-in queries by their signatures."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from eventmere import plans, streaming
from eventmere.results import JobResult

Modules = Sequence[ModuleType]
Query = Callable[[SparkSession, str], DataFrame]

EVENT_JOBS = (plans, streaming)


def discover_jobs(modules: Modules = EVENT_JOBS) -> dict[str, Callable[..., JobResult]]:
    """Find job entry points: public functions annotated as returning a ``JobResult``."""
    return {
        function.__name__: function
        for function in _iter_public_functions(modules)
        if inspect.signature(function).return_annotation is JobResult
    }


def queries(modules: Modules = EVENT_JOBS) -> dict[str, Query]:
    """Find queries: public functions that take ``(spark, data_dir)`` and return a DataFrame."""
    return {
        function.__name__: function
        for function in _iter_public_functions(modules)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _iter_public_functions(modules: Modules) -> Iterator[Callable]:
    for root in modules:
        submodules = pkgutil.walk_packages(
            getattr(root, "__path__", []), f"{root.__name__}."
        )
        for module in (
            root,
            *(importlib.import_module(info.name) for info in submodules),
        ):
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    yield function
