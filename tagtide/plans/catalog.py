"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagtide.plans import (
    feed,
    hashtags,
    leaderboards,
    lengths,
    logs,
    stores,
    topics,
    trending,
    words,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (
        feed,
        hashtags,
        leaderboards,
        lengths,
        logs,
        stores,
        topics,
        trending,
        words,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
