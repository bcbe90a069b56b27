"""Registry of built-in queries by topic and name. Each takes a session and a data folder, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from salesmart.analytics import queries as analytics
from salesmart.incremental import queries as incremental
from salesmart.jobs import queries as jobs
from salesmart.models import queries as models
from salesmart.plans import queries as plans
from salesmart.plans import steps
from salesmart.quality import queries as quality
from salesmart.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


QUERIES_BY_TOPIC = {
    "Tables and reports": _discover_queries(plans),
    "Layer jobs, sources and sinks": _discover_queries(jobs),
    "Later deliveries": _discover_queries(incremental),
    "Streaming": _discover_queries(streaming),
    "Data quality": _discover_queries(quality),
    "Analyses": _discover_queries(analytics),
    "Models": _discover_queries(models),
    "Single steps": _discover_queries(steps),
}
QUERIES = {
    name: query
    for topic_queries in QUERIES_BY_TOPIC.values()
    for name, query in topic_queries.items()
}
