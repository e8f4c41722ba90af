"""Run graph algorithms on the 168 hourly graphs, one for each weekday and hour."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from tripatlas.functions.clock import hour_of_week
from tripatlas.operators.index import aggregate_totals
from tripatlas.schema import KEY_COLUMNS, ROUTE_COLUMNS, TIME_SLOT_COLUMNS
from tripatlas.session import LINKS_PER_TASK
from tripatlas.storage.workspace import IterationStateStore, materialize, step_tables

NODE = (*TIME_SLOT_COLUMNS, "zone_id")
NODE_SCHEMA = "weekday string, hour int, zone_id bigint"

# Clamp the task count: executors may still be starting, and there are only a few hundred hours or zones to distribute.
_MIN_TASKS = 8
_MAX_TASKS = 256


def get_nodes(links: DataFrame) -> DataFrame:
    """Return the distinct pickup and dropoff zones of each hourly graph."""
    return links.select(
        *TIME_SLOT_COLUMNS, explode(array(*ROUTE_COLUMNS)).alias("zone_id")
    ).distinct()


def repartition_for_parallelism(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame that AQE would otherwise coalesce into too few partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(max(parallelism, _MIN_TASKS), _MAX_TASKS), *columns)


def apply_per_hour(
    routes: DataFrame, solver: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply a pandas function to the routes of each weekday and hour. The caller must bound the group size."""
    return (
        repartition_for_parallelism(routes, *TIME_SLOT_COLUMNS)
        .groupBy(*TIME_SLOT_COLUMNS)
        .applyInPandas(solver, schema)
    )


def solve_hourly_graphs(
    trips: DataFrame,
    local_solver: Callable[[pd.DataFrame], pd.DataFrame],
    distributed_solver: Callable[[DataFrame, IterationStateStore], DataFrame],
    schema: str,
) -> DataFrame:
    """Aggregate trips into weighted edges and solve each hourly graph, choosing the solver by edge count.

    A graph of 265 zones has at most 70,225 edges and runs in one task with ``local_solver``. Zone IDs are not
    validated, so edges are counted first, and graphs above ``spark.tripatlas.linksPerTask`` use ``distributed_solver``.
    """
    links = materialize(aggregate_totals(trips).select(*KEY_COLUMNS, "trip_count"))
    edge_counts = links.groupBy(hour_of_week().alias("week_hour")).count()
    large_graphs = edge_counts.where(
        col("count") > LINKS_PER_TASK.get(trips.sparkSession)
    )
    large_hours = [row.week_hour for row in large_graphs.collect()]
    if not large_hours:
        return apply_per_hour(links, local_solver, schema)
    is_large = hour_of_week().isin(large_hours)
    with step_tables(trips.sparkSession) as state_store:
        distributed_result = materialize(
            distributed_solver(state_store.save(links.where(is_large)), state_store)
        )
    return apply_per_hour(links.where(~is_large), local_solver, schema).unionByName(
        distributed_result
    )
