"""Run a job or a query. Pass Spark settings to spark-submit, or with --conf.

Specify a table as a Parquet path, or as db:NAME for a table in the database configured by
spark.footfall.jdbc.url, .user and .password. Specify a date as yyyy-MM-dd, 'today', or
'today@2022' to replay today's month and day in that year. Specify a feed by URL, and a landing
directory or run log by path; to set other fields, pass a JSON object instead. Tree parameters are
also passed as a JSON object.
"""

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from footfall.errors import FootfallError
from footfall.functions.clock import DateLike, as_day, replace_year
from footfall.models.params import TreeParams
from footfall.operators.series import filter_by_group
from footfall.plans import (
    backfill,
    backtest,
    experiment,
    features,
    ingest,
    monitoring,
    predictions,
    readings,
    series,
    training,
)
from footfall.plans.daily import DailyRun
from footfall.plans.promotion import ModelRegistry
from footfall.queries.catalog import QUERIES
from footfall.session import get_or_create_session
from footfall.sources.database import DatabaseTable
from footfall.sources.http_feed import Feed
from footfall.sources.run_log import RunLog
from footfall.sources.tables import Table, replace_table
from footfall.streaming.coverage import ReportingCoverage
from footfall.streaming.devices import DeviceStatus
from footfall.streaming.feed import FeedIngest
from footfall.streaming.monitoring import LiveMonitoring
from footfall.streaming.predictions import LatestPredictions
from footfall.streaming.runner import LandingSource
from footfall.streaming.series import LiveSeries

log = logging.getLogger("footfall")


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    group: str | None = None,
    output: Table = "",
) -> None:
    """Run a named query on a data directory, and preview the result or write it to a table.

    ``group`` filters the result to a single group key.
    """
    if name not in QUERIES:
        raise ValueError(
            f"unknown query {name!r}; choose one of {', '.join(sorted(QUERIES))}"
        )
    df = QUERIES[name](spark, data_dir)
    if group is not None:
        df = filter_by_group(df, group)
    if output:
        log.info("wrote %d rows to %s", replace_table(df, output), output)
    else:
        df.show(truncate=False)


# A command is a function, or a class with a ``run`` method. Its parameters become CLI options.
COMMANDS: dict[str, Callable] = {
    "daily": DailyRun,
    "fetch": ingest.fetch_days,
    "fetch-runs": ingest.fetch_run_windows,
    "ingest": ingest.ingest_window,
    "features": features.build_features,
    "tune": training.tune,
    "train": training.train,
    "score": predictions.score,
    "monitor": monitoring.monitor_day,
    "holdout": training.judge_on_holdout,
    "backtest": backtest.rolling_backtest,
    "promote": ModelRegistry,
    "experiment": experiment.short_horizon_experiment,
    "backfill-feed": backfill.backfill_feed,
    "backfill-monitoring": monitoring.backfill_monitoring,
    "quarantine": readings.quarantine_readings,
    "store-readings": readings.store_readings,
    "merge-feed": readings.merge_feed,
    "store-series": series.store_series,
    "refresh-series": series.refresh_series,
    "series-history": series.SeriesHistory,
    "replace-forecast-days": predictions.replace_forecast_days,
    "publish": predictions.publish_predictions,
    "stream-feed": FeedIngest,
    "stream-series": LiveSeries,
    "stream-devices": DeviceStatus,
    "stream-coverage": ReportingCoverage,
    "stream-predictions": LatestPredictions,
    "stream-monitoring": LiveMonitoring,
    "query": run_query,
}


def _table(spark: SparkSession, text: str) -> Table:
    return _parse_database_table(spark, text) if text.startswith("db:") else text


def _parse_database_table(spark: SparkSession, text: str) -> DatabaseTable:
    return DatabaseTable.from_settings(spark, text.removeprefix("db:"))


def _parse_day(_: SparkSession, text: str) -> dt.date:
    prefix, _, year = text.partition("@")
    if prefix != "today":
        return as_day(text)
    today = dt.datetime.now(dt.timezone.utc).date()
    return replace_year(today, int(year or today.year))


def _fields(text: str, default_field: str) -> dict[str, object]:
    return json.loads(text) if text.startswith("{") else {default_field: text}


# Option parsers by parameter type. Parameters of any other type receive the raw string.
_ARGUMENT_PARSERS: dict[object, Callable[[SparkSession, str], object]] = {
    Table: _table,
    DatabaseTable: _parse_database_table,
    DateLike: _parse_day,
    RunLog: lambda spark, text: RunLog(spark, **_fields(text, "path")),
    Feed: lambda _, text: Feed(**_fields(text, "url")),
    LandingSource: lambda _, text: LandingSource(**_fields(text, "path")),
    TreeParams: lambda _, text: TreeParams(**json.loads(text)),
    Sequence[int]: lambda _, text: [int(part) for part in text.split(",")],
    int: lambda _, text: int(text),
}
_ARGUMENT_PARSERS |= {
    arg_type | None: parser for arg_type, parser in _ARGUMENT_PARSERS.items()
}


def _get_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target).parameters.values()
    return [
        parameter for parameter in parameters if parameter.name not in ("self", "spark")
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    parser.add_argument("--master", help="where to run, unless spark-submit says so")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        help_text = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        for parameter in _get_parameters(job) + (
            _get_parameters(job.run) if inspect.isclass(job) else []
        ):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                action="store_true" if parameter.annotation is bool else "store",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
            )
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> object:
    """Run a parsed command on a Spark session and return the job's result."""
    options = vars(args)

    def build_kwargs(target: Callable) -> dict[str, object]:
        return {
            p.name: _ARGUMENT_PARSERS.get(p.annotation, lambda _, text: text)(
                spark, options[p.name]
            )
            for p in _get_parameters(target)
            if p.name in options
        }

    job = COMMANDS[args.command]
    result = job(spark, **build_kwargs(job))
    return result.run(**build_kwargs(job.run)) if inspect.isclass(job) else result


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the command line, run the command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    spark = get_or_create_session(f"footfall {args.command}", args.master, settings)
    try:
        run_command(spark, args)
    except (FootfallError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
