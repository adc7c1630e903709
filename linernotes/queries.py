"""Discover queries and run them by name against a directory of snapshot tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linernotes.plans.enrich import queries as enrich
from linernotes.plans.graph import queries as graph
from linernotes.plans.harvest import queries as harvest
from linernotes.plans.models import queries as models
from linernotes.plans.network import queries as network
from linernotes.plans.reports import queries as reports
from linernotes.plans.sketches import queries as sketches
from linernotes.plans.view import queries as view
from linernotes.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def snapshot_queries() -> dict[str, Query]:
    """Return the public functions of all ``queries`` modules, keyed by name.

    Each function takes a Spark session and the snapshot directory.
    """
    return {
        name: function
        for module in (
            harvest,
            enrich,
            view,
            graph,
            reports,
            network,
            sketches,
            models,
            streaming,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, snapshots: str, output: str) -> DataFrame:
    """Run the named query on the snapshot tables and write the result to a new Parquet table."""
    queries = snapshot_queries()
    if name not in queries:
        raise ValueError(
            f"no query is called {name}; there are: {', '.join(sorted(queries))}"
        )
    queries[name](spark, snapshots).write.parquet(output, mode="errorifexists")
    return spark.read.parquet(output)
