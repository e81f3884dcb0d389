"""Finding the library's queries by name. A query is a function of a session and a folder of landed feeds."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchloom.analysis import queries as analysis
from matchloom.models import queries as models
from matchloom.plans import queries as plans
from matchloom.quality import queries as quality
from matchloom.storage import queries as sources
from matchloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """The public functions of every package's `queries` module."""
    return {
        name: query
        for module in (models, analysis, quality, sources, plans, streaming)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
