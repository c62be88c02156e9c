"""Registry of all queries, keyed by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

TOPICS = (
    "exports",
    "cleaning",
    "quality",
    "reports",
    "revisions",
    "geography",
    "prediction",
    "live",
)


def get_topic_queries(topic: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a topic's ``queries`` module, keyed by name."""
    module = import_module(f"sirenlake.plans.{topic}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
