"""The command line: list and run batch jobs, query the reporting views, start streams, extract a database."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardtide.plans import (
    cleaning,
    cohorts,
    dashboards,
    engagement,
    incremental,
    lifecycle,
    loading,
    predictions,
    quality,
    refresh,
    reports,
    retention,
    risk,
    support,
)
from cardtide.rules import DEFAULT_RULES, Rules
from cardtide.session import build_session
from cardtide.sources.database import Database
from cardtide.sources.schemas import ENTITIES
from cardtide.sources.table import Table
from cardtide.streaming.landing import STREAMS, LandingZone

_JOB_MODULES = (
    loading,
    quality,
    cleaning,
    lifecycle,
    engagement,
    risk,
    cohorts,
    retention,
    support,
    dashboards,
    predictions,
    refresh,
    reports,
    incremental,
)

_RAW_TABLES = {entity.name: entity for entity in ENTITIES}

# A job is any public function in a job module whose first two parameters are `spark` and `data_dir`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and not name.startswith("_")
    and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:34} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardtide").setLevel(logging.INFO)
    options.action(build_session(), options).show(options.show, truncate=False)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters
    kwargs = {
        "rules": options.rule and _build_rules(options),
        "database": options.database,
        "redo": options.redo,
    }
    kwargs["entity"] = _RAW_TABLES.get(options.table)
    kwargs = {name: value for name, value in kwargs.items() if value}
    if unsupported := kwargs.keys() - job_params.keys():
        raise SystemExit(f"{options.job} takes no {' or '.join(sorted(unsupported))}")
    if "out_dir" in job_params:
        return job(spark, options.data, out_dir=options.out, **kwargs)
    result = job(spark, options.data, **kwargs)
    return (
        Table(spark, f"{options.out}/{options.job}").replace(result)
        if options.out
        else result
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if not options.out:
        return refresh.sql_views(
            spark, options.data, _build_rules(options), options.query
        )
    refresh.full_refresh(spark, options.data, options.out, rules=_build_rules(options))
    return spark.sql(options.query)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    landing = LandingZone(
        spark,
        options.landing,
        options.data,
        options.out,
        _build_rules(options),
        options.every,
    )
    return STREAMS[options.job](landing).result()


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    database = Database(**json.loads(options.connection.read_text()))
    return loading.extract_database(spark, database, options.out, dict(options.table))


def _build_rules(options: argparse.Namespace) -> Rules:
    return Rules(**dict(options.rule))


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_rule_override(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, converting the value to the type of the rule's default."""
    name, value = _parse_key_value(text)
    defaults = asdict(DEFAULT_RULES)
    if name not in defaults:
        raise argparse.ArgumentTypeError(
            f"unknown rule {name!r}; choose from {', '.join(defaults)}"
        )
    default = defaults[name]
    if isinstance(default, tuple):
        return name, tuple(map(type(default[0]), value.split(",")))
    return name, (
        date.fromisoformat(value) if isinstance(default, date) else type(default)(value)
    )


def _build_parser() -> argparse.ArgumentParser:
    display_parser = argparse.ArgumentParser(add_help=False)
    display_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows of the result to print"
    )
    data_parser = argparse.ArgumentParser(add_help=False, parents=[display_parser])
    data_parser.add_argument("--data", required=True, help="folder of the raw tables")
    data_parser.add_argument(
        "--rule",
        type=_parse_rule_override,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="override a business rule, such as ticket_cutoff=2024-09-30 or activation_windows=7,30,90",
    )

    parser = argparse.ArgumentParser(prog="cardtide", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the batch jobs")

    run = commands.add_parser("run", parents=[data_parser], help="run a batch job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--out", help="folder for the job's tables")
    run.add_argument(
        "--database",
        help="publish the job's tables as permanent views in this database",
    )
    run.add_argument(
        "--table",
        choices=_RAW_TABLES,
        help="for jobs on one raw table: which, if not the transactions",
    )
    run.add_argument(
        "--redo",
        type=date.fromisoformat,
        action="append",
        help="churn_flag_backfill: redo this date's month",
    )
    run.set_defaults(action=_run_job)

    sql = commands.add_parser(
        "sql", parents=[data_parser], help="run SQL over the reporting views"
    )
    sql.add_argument("query")
    sql.add_argument(
        "--out",
        help="answer from the refresh stored here, after bringing it up to date",
    )
    sql.set_defaults(action=_run_sql)

    stream = commands.add_parser(
        "stream", parents=[data_parser], help="start or resume a streaming job"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder in which new files arrive"
    )
    stream.add_argument(
        "--out", required=True, help="folder for the stream's table and checkpoint"
    )
    stream.add_argument(
        "--every", help='keep running with this interval, such as "1 minute"'
    )
    stream.set_defaults(action=_run_stream)

    extract = commands.add_parser(
        "extract", parents=[display_parser], help="copy tables out of a SQL database"
    )
    extract.add_argument(
        "--connection",
        type=Path,
        required=True,
        help="JSON file with url and properties",
    )
    extract.add_argument(
        "--table",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="RELATION=TABLE",
    )
    extract.add_argument("--out", required=True, help="folder for the copies")
    extract.set_defaults(action=_run_extract)
    return parser
