"""Table maintenance commands. Each can be safely interrupted and rerun."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tripatlas.cli import arguments as args
from tripatlas.cli.arguments import Argument, CommandGroup
from tripatlas.plans.backfill import MonthlyIndex
from tripatlas.plans.maintenance import (
    IncrementalIndex,
    RefreshableIndex,
    RetractableIndex,
)
from tripatlas.schema import (
    LINES_SCHEMA,
    REQUESTS_SCHEMA,
    TRIP_VALUES_SCHEMA,
    TRIPS_SCHEMA,
)
from tripatlas.sources.tables import read_stream, read_table, write_index_table
from tripatlas.sources.trip_csv import read_trip_lines
from tripatlas.streaming.aggregates import (
    HourlyDemandJob,
    StreamingIndexJob,
    RouteWindowJob,
)
from tripatlas.streaming.intake import TripDeduplicationJob, TripIngestJob
from tripatlas.streaming.job import StreamJob
from tripatlas.streaming.serving import RequestLookupJob, SlowTripAlertJob

commands = CommandGroup()

_INTERVAL = Argument(
    "--interval", help="keep running, with a batch this often, such as '1 minute'"
)
_STREAM_SCHEMAS = {
    "lines": LINES_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "trips": TRIPS_SCHEMA,
}
_INDEX_STORES = {
    "merge": IncrementalIndex,
    "refresh": RefreshableIndex,
    "track": RetractableIndex,
    "stream-index": StreamingIndexJob,
}


@commands.add(
    "merge",
    args.TRIPS_ARG,
    args.STORE_ARG,
    Argument(
        "--batch",
        help="merge all trips as one batch of this name, instead of by month of received_at",
    ),
)
def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge newly loaded trips into a stored index, skipping previously merged batches."""
    index = IncrementalIndex(spark, options.store)
    trips = read_table(spark, options.trips, TRIPS_SCHEMA)
    if options.batch:
        index.merge(options.batch, trips)
    else:
        index.merge_by_month(trips)
    print("merged batches:", *index.merged_batches())


@commands.add(
    "backfill",
    args.TRIPS_ARG,
    args.STORE_ARG,
    Argument(
        "--redo",
        nargs="+",
        metavar="MONTH",
        help="rebuild just these months, given as yyyy-MM",
    ),
)
def backfill(spark: SparkSession, options: Namespace) -> None:
    """Build one index per month, skipping completed months."""
    index = MonthlyIndex(spark, options.store)
    trips = read_table(spark, options.trips, TRIP_VALUES_SCHEMA)
    if options.redo:
        index.rebuild(trips, options.redo)
    else:
        index.backfill(trips)
    print("finished months:", *index.finished_months())


@commands.add(
    "refresh",
    args.TRIPS_ARG,
    args.STORE_ARG,
    Argument(
        "--start-from",
        metavar="INDEX",
        help="saved index with which to fill the store first",
    ),
    args.INDEX_FORMAT_ARG,
)
def refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upsert the means of newer trips into an index that has no counts."""
    index = RefreshableIndex(spark, options.store)
    if options.start_from:
        index.store(args.load_index(spark, options.start_from, options.form))
    index.refresh(read_table(spark, options.trips, TRIP_VALUES_SCHEMA))
    return index.read().groupBy("outcome").count().orderBy("outcome")


@commands.add("track", args.RAW_FILES_ARG, args.STORE_ARG, args.ROOT_ARG)
def track(spark: SparkSession, options: Namespace) -> None:
    """Build and store an index of raw trip files that supports retracting files later."""
    lines = read_trip_lines(spark, options.source, numbered=True, root=options.root)
    RetractableIndex(spark, options.store).build(lines)


@commands.add("retract", args.RAW_FILES_ARG, args.STORE_ARG, args.ROOT_ARG)
def retract(spark: SparkSession, options: Namespace) -> DataFrame:
    """Retract trip files from a tracked index. Use the same root as when they were tracked."""
    lines = read_trip_lines(spark, options.source, numbered=True, root=options.root)
    report = RetractableIndex(spark, options.store).retract(lines)
    return (
        report.groupBy()
        .sum("removed_count", "trip_count")
        .toDF("removed_trips", "remaining_trips")
    )


@commands.add(
    "stream-ingest",
    Argument("lines", help="Parquet table of trip lines"),
    args.STORE_ARG,
    _INTERVAL,
)
def stream_ingest(spark: SparkSession, options: Namespace) -> None:
    """Parse incoming trip lines into a typed table and quarantine invalid lines."""
    _run_streaming_job(TripIngestJob(spark, options.store), options, "lines")


@commands.add("stream-distinct", args.TRIPS_ARG, args.STORE_ARG, _INTERVAL)
def stream_distinct(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate and append incoming trips."""
    _run_streaming_job(TripDeduplicationJob(spark, options.store), options, "trips")


@commands.add("stream-index", args.TRIPS_ARG, args.STORE_ARG, _INTERVAL)
def stream_index(spark: SparkSession, options: Namespace) -> None:
    """Update an index incrementally from incoming trips."""
    _run_streaming_job(StreamingIndexJob(spark, options.store), options, "trips")


@commands.add("stream-windows", args.TRIPS_ARG, args.STORE_ARG, _INTERVAL)
def stream_windows(spark: SparkSession, options: Namespace) -> None:
    """Maintain per-route means over a one-hour sliding window."""
    _run_streaming_job(RouteWindowJob(spark, options.store), options, "trips")


@commands.add(
    "stream-demand", args.REQUESTS_ARG, args.TRIPS_ARG, args.STORE_ARG, _INTERVAL
)
def stream_demand(spark: SparkSession, options: Namespace) -> None:
    """Maintain hourly request and pickup counts per zone."""
    _run_streaming_job(
        HourlyDemandJob(spark, options.store), options, "requests", "trips"
    )


@commands.add(
    "stream-answers",
    args.INDEX,
    args.REQUESTS_ARG,
    args.STORE_ARG,
    args.INDEX_FORMAT_ARG,
    _INTERVAL,
)
def stream_answers(spark: SparkSession, options: Namespace) -> None:
    """Look up incoming requests in the index, writing one response per request."""
    index = args.load_index(spark, options.index, options.form)
    _run_streaming_job(
        RequestLookupJob(spark, options.store, index), options, "requests"
    )


@commands.add(
    "stream-alerts",
    args.INDEX,
    args.TRIPS_ARG,
    args.STORE_ARG,
    args.INDEX_FORMAT_ARG,
    Argument(
        "--factor",
        type=float,
        default=2.0,
        help="how many times the usual duration raises an alert",
    ),
    _INTERVAL,
)
def stream_alerts(spark: SparkSession, options: Namespace) -> None:
    """Write an alert for each incoming trip that far exceeds its mean duration in the index."""
    index = args.load_index(spark, options.index, options.form)
    _run_streaming_job(
        SlowTripAlertJob(spark, options.store, index, options.factor), options, "trips"
    )


@commands.add(
    "publish",
    Argument("kind", choices=_INDEX_STORES, help="command that keeps it"),
    args.STORE_ARG,
    args.TARGET_ARG,
)
def publish(spark: SparkSession, options: Namespace) -> None:
    """Write a snapshot of a stored index to an index table for lookups."""
    write_index_table(
        _INDEX_STORES[options.kind](spark, options.store).read(),
        options.target,
        replace=True,
    )


def _run_streaming_job(job: StreamJob, options: Namespace, *input_names: str) -> None:
    streams = (
        read_stream(job.spark, getattr(options, name), _STREAM_SCHEMAS[name])
        for name in input_names
    )
    job.start(*streams, interval=options.interval).awaitTermination()
