"""Named query discovery."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "statements",
    "loading",
    "ledger",
    "merchants",
    "matching",
    "reports",
    "estimates",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each topic's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"hearthbook.plans.{topic}.queries") for topic in TOPICS
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }
