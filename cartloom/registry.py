"""Every query and job by name. Each is a function of a session and a folder of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "model",
    "quality",
    "reports",
    "insights",
    "learning",
    "plans",
    "streaming",
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (import_module(f"cartloom.{package}.queries") for package in PACKAGES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_description(name: str) -> str:
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def writes_output(name: str) -> bool:
    """Whether this is a job that stores tables or files, and so takes an ``out_dir``."""
    return "out_dir" in inspect.signature(QUERIES[name]).parameters
