"""The command line: publish reports, and list or run any job."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from boxledger.jobs import all_jobs
from boxledger.plans.nightly import run_nightly
from boxledger.plans.report import run_daily_job
from boxledger.plans.reruns import backfill, refresh
from boxledger.plans.staged import run_in_stages
from boxledger.session import build_session
from boxledger.sources.reports import ReportTables
from boxledger.sources.tables import read_source, read_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def build_session_parser() -> argparse.ArgumentParser:
    """Build a parent parser that collects Spark settings in ``conf`` as (name, value) pairs."""

    def parse_setting(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser = argparse.ArgumentParser(add_help=False)
    help_text = "a Spark setting, such as the catalog's; may be repeated"
    parser.add_argument(
        "--conf",
        type=parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parse_date = date.fromisoformat
    session_parser = build_session_parser()
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "source", help="the snapshots: a Parquet path, or a catalog table or view"
    )
    target_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    target_parser.add_argument(
        "target", help="the folder that holds the published tables"
    )
    target_parser.add_argument(
        "--name", default=ReportTables.name, help="table name before the date"
    )
    publish_parser = argparse.ArgumentParser(
        add_help=False, parents=[source_parser, target_parser]
    )

    parser = argparse.ArgumentParser(prog="boxledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    report_parser = subparsers.add_parser(
        "report", parents=[publish_parser], help="publish one day's report"
    )
    report_parser.add_argument("run_date", type=parse_date, help="yyyy-mm-dd")
    mode_group = report_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--staged", action="store_true", help="store each stage; resume after a stop"
    )
    mode_group.add_argument(
        "--refresh",
        type=parse_date,
        metavar="DATE",
        help="start from the report of DATE",
    )
    report_parser.set_defaults(command=_report)

    backfill_parser = subparsers.add_parser(
        "backfill", parents=[publish_parser], help="publish past days' reports"
    )
    backfill_parser.add_argument(
        "run_dates", type=parse_date, nargs="+", help="yyyy-mm-dd"
    )
    backfill_parser.set_defaults(command=_backfill)

    nightly_parser = subparsers.add_parser(
        "nightly", parents=[publish_parser], help="load files, then publish"
    )
    nightly_parser.add_argument("run_date", type=parse_date, help="yyyy-mm-dd")
    nightly_parser.add_argument(
        "landing", help="the folder that holds landing_lines.parquet"
    )
    nightly_parser.set_defaults(command=_nightly)

    register_parser = subparsers.add_parser(
        "register", parents=[target_parser], help="restore catalog entries"
    )
    register_parser.add_argument(
        "run_dates", type=parse_date, nargs="+", help="yyyy-mm-dd"
    )
    register_parser.set_defaults(command=_register)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run_parser = subparsers.add_parser(
        "run", parents=[session_parser], help="run a job over a folder of tables"
    )
    run_parser.add_argument("job", choices=all_jobs(), metavar="job")
    run_parser.add_argument(
        "data_dir", help="the folder that holds NAME.parquet for each table"
    )
    run_parser.add_argument(
        "--run-date", type=parse_date, help="yyyy-mm-dd, for jobs that depend on it"
    )
    run_parser.add_argument(
        "--target", help="the folder for the job's own tables, if it keeps any"
    )
    run_parser.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    run_parser.set_defaults(command=_run)
    return parser


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(settings=dict(options.conf))


def _get_report_tables(options: argparse.Namespace) -> ReportTables:
    return ReportTables(_create_session(options), options.target, options.name)


def _report(options: argparse.Namespace) -> None:
    tables = _get_report_tables(options)
    if options.refresh:
        refresh(options.source, tables, options.refresh, options.run_date)
    elif options.staged:
        run_in_stages(options.source, tables, options.run_date)
    else:
        run_daily_job(options.source, tables, options.run_date)
    print(tables.path(options.run_date))


def _backfill(options: argparse.Namespace) -> None:
    tables = _get_report_tables(options)
    backfill(options.source, tables, options.run_dates)
    print(*map(tables.path, options.run_dates), sep="\n")


def _nightly(options: argparse.Namespace) -> None:
    tables = _get_report_tables(options)
    lines = read_table(tables.spark, options.landing, "landing_lines")
    run_nightly(
        read_source(tables.spark, options.source), lines, tables, options.run_date
    )
    print(tables.path(options.run_date))


def _register(options: argparse.Namespace) -> None:
    print(*map(_get_report_tables(options).register, options.run_dates), sep="\n")


def _list(options: argparse.Namespace) -> None:
    for name, job_func in all_jobs().items():
        print(f"{name:31}{inspect.getdoc(job_func).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job_func = all_jobs()[options.job]
    optional_args = {"run_date": options.run_date, "target": options.target}
    job_kwargs = {name: value for name, value in optional_args.items() if value}
    if unsupported_args := job_kwargs.keys() - inspect.signature(job_func).parameters:
        raise SystemExit(
            f"{options.job} takes no {' or '.join(sorted(unsupported_args))}"
        )
    result = job_func(_create_session(options), options.data_dir, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
