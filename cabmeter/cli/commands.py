"""Register jobs as CLI subcommands and run them."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from cabmeter.cli.arguments import TOPIC_HELP, add_arguments, build_job_kwargs
from cabmeter.plans import (
    analysis,
    conversion,
    daily_counts,
    demand_pattern,
    distance_model,
    fare_model,
    file_schemas,
    monthly_table,
    price_model,
    refresh,
    scoring,
    serving_models,
    travel_time,
    zone_lookup,
)
from cabmeter.queries.by_name import run_query
from cabmeter.session import build_session
from cabmeter.sources.results import read_result
from cabmeter.streaming import (
    current_trips,
    feeder,
    ingest,
    learning,
    live_runs,
    monitoring,
    pricing,
    recovery,
    surge,
    zone_demand,
)
from cabmeter.streaming.topics import topic_at

BATCH_JOBS = {
    "analyze": analysis.analyze_usage,
    "sql": analysis.answer_sql,
    "query": run_query,
    "show": read_result,
    "schema": file_schemas.print_schemas,
    "check-schemas": file_schemas.describe_trip_files,
    "store-by-month": conversion.store_by_month,
    "export-csv": conversion.export_csv,
    "import-trip-csv": conversion.import_trip_csv,
    "import-zone-csv": conversion.import_zone_csv,
    "separate-rejects": conversion.separate_rejects,
    "load-months": monthly_table.load_first_editions,
    "load-deliveries": monthly_table.load_deliveries,
    "update-daily-counts": daily_counts.update_daily_counts,
    "revise-zones": zone_lookup.revise_zones,
    "prepare": fare_model.prepare,
    "tune": fare_model.tune,
    "train": fare_model.train,
    "refresh": refresh.refresh,
    "train-spark-ml": fare_model.train_spark_ml,
    "train-distance-model": distance_model.train_distance_model,
    "train-travel-time": travel_time.train_travel_time,
    "train-price-model": price_model.train_from_csv,
    "fit-on-all": serving_models.fit_and_save,
    "publish-versions": price_model.publish_monthly_versions,
    "learn-demand": demand_pattern.record_traffic,
    "score": scoring.score_deliveries,
    "replay": feeder.replay,
    "replay-and-price": live_runs.train_replay_and_price,
    "watch": live_runs.watch_replay,
    "sort-messages": recovery.sort_messages,
    "recover-messages": recovery.recover_messages,
    "merge-files": current_trips.merge_trip_files,
    "report-demand": zone_demand.report_demand,
    "report-prices": surge.adjusted_prices,
}

STREAM_JOBS = {
    "price": pricing.pricing_job,
    "price-full-model": pricing.fare_model_job,
    "price-by-version": pricing.rollover_job,
    "price-by-demand": surge.surge_job,
    "travel-time": pricing.travel_time_job,
    "parse": ingest.parsing_job,
    "quarantine": pricing.quarantine_job,
    "archive": ingest.archive_job,
    "current-trips": current_trips.current_trips_job,
    "drop-resends": ingest.deduplication_job,
    "daily-trips": monitoring.daily_trips_job,
    "payment-stats": monitoring.payment_stats_job,
    "price-error": monitoring.price_error_job,
    "arrival-delay": monitoring.arrival_delay_job,
    "zone-demand": zone_demand.zone_demand_job,
    "learn-price-model": learning.learning_job,
}


def _run_batch(spark: SparkSession, given: Namespace) -> None:
    result = given.job(spark, **build_job_kwargs(given.job, given))
    for title, output in (
        result.items() if isinstance(result, dict) else [("result", result)]
    ):
        if isinstance(output, DataFrame) and given.show:
            print(f"{title}:")
            output.show(given.show, truncate=60)


def _run_stream(spark: SparkSession, given: Namespace) -> None:
    job = given.job(**build_job_kwargs(given.job, given))
    job.start(
        spark, topic_at(given.topic, given.from_latest), given.interval
    ).awaitTermination()


def _add_job_parser(
    add_parser: Callable[..., ArgumentParser], name: str, job: Callable
) -> ArgumentParser:
    description = inspect.getdoc(job).replace("``", "")
    parser = add_parser(name, help=description.splitlines()[0], description=description)
    parser.set_defaults(job=job)
    return parser


def build_parser() -> ArgumentParser:
    """Build the parser for all subcommands, using each job's docstring as its help text."""
    parser = ArgumentParser(
        prog="cabmeter",
        description="Taxi trip analytics, fare models and live pricing.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in BATCH_JOBS.items():
        batch_cmd = _add_job_parser(subparsers.add_parser, name, job)
        add_arguments(batch_cmd, job)
        batch_cmd.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print; default: %(default)s",
        )
        batch_cmd.set_defaults(run=_run_batch)

    stream_parser = subparsers.add_parser("stream", help="Run a job on the live feed.")
    stream_subparsers = stream_parser.add_subparsers(required=True, metavar="job")
    for name, job in STREAM_JOBS.items():
        stream_cmd = _add_job_parser(stream_subparsers.add_parser, name, job)
        stream_cmd.add_argument("topic", help=TOPIC_HELP)
        add_arguments(stream_cmd, job)
        stream_cmd.add_argument(
            "--from-latest",
            action="store_true",
            help="skip the backlog on the first start",
        )
        stream_cmd.add_argument(
            "--interval",
            help="such as '10 seconds'; without it, the job ends when it has caught up",
        )
        stream_cmd.set_defaults(run=_run_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. On invalid input, exit with an error message and a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabmeter").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (
        AnalysisException,
        SparkRuntimeException,
        FileExistsError,
        FileNotFoundError,
        ValueError,
    ) as error:
        sys.exit(f"cabmeter: {error}")
