"""The ``signalyard`` command: run a job, and look after a store."""

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from signalyard.jobs import JOBS, STORE_REPORTS
from signalyard.plans.cycling import PARTIAL, CYCLE_SUMMARIES
from signalyard.session import build_session
from signalyard.settings import SettingsError
from signalyard.storage.retention import expire
from signalyard.storage.store import Store

_TIME_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 for a cycle in which a source failed, and 2 for wrong arguments."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("signalyard").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except SettingsError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="signalyard",
        description="Loads, reports and alerts on platform telemetry.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, command: Callable[[argparse.Namespace], int | None]
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    add("list", _list_jobs)
    run = add("run", _run_job)
    run.add_argument(
        "job",
        choices=JOBS,
        metavar="JOB",
        help="one of those that 'signalyard list' names",
    )
    run.add_argument("--data", required=True, help="the folder of raw tables")
    run.add_argument(
        "--store", help="the folder of stored tables, for the jobs that write"
    )
    report = add("report", _run_report)
    report.add_argument("report", choices=STORE_REPORTS)
    for command in (run, report):
        command.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a parameter of the job",
        )
        command.add_argument(
            "--out",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        command.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to show; with 0 none is computed",
        )
    tables = add("tables", _list_tables)
    history = add("history", _show_history)
    history.add_argument("--rows", type=int, default=20, help="how many loads to show")
    expiry = add("expire", _expire_tables)
    expiry.add_argument(
        "--as-of",
        type=_read_instant,
        default=datetime.now(UTC),
        help="the default is now",
    )
    for command in (report, tables, history, expiry):
        command.add_argument(
            "--store", required=True, help="the folder of stored tables"
        )
    return parser


def _list_jobs(options: argparse.Namespace) -> None:
    """Name every job and say what it does."""
    for name, job in JOBS.items():
        print(f"{name:34}{job.__doc__.splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> int:
    """Run one job."""
    job = JOBS[options.job]
    arguments = parse_job_arguments(job, options.store, options.set)
    spark = build_session()
    _output_result(job(spark, options.data, **arguments), options)
    summary = (
        Store(spark, options.store).ledger.last_note(CYCLE_SUMMARIES, options.job)
        if options.store
        else {}
    )
    return 1 if summary.get("status") == PARTIAL else 0


def _run_report(options: argparse.Namespace) -> None:
    """Report from a store alone, without the raw tables."""
    report = STORE_REPORTS[options.report]
    _output_result(
        report(
            build_session(),
            options.store,
            **parse_job_arguments(report, None, options.set),
        ),
        options,
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.out:
        result.write.parquet(options.out)
    elif options.rows:
        result.show(options.rows, truncate=40)


def _list_tables(options: argparse.Namespace) -> None:
    """Name the tables of a store with their retention and columns."""
    for table in Store(build_session(), options.store).tables():
        kept = (
            f"kept {table.retention_days} days by {table.time_column}"
            if table.time_column
            else "replaced whole"
        )
        print(f"{table.name} ({kept}): {', '.join(table.columns)}")


def _show_history(options: argparse.Namespace) -> None:
    """Show the newest loads of a store with their counts."""
    history = Store(build_session(), options.store).ledger.history()
    history.drop("table").orderBy("finished_at", ascending=False).show(
        options.rows, truncate=False
    )


def _expire_tables(options: argparse.Namespace) -> None:
    """Expire the old rows of every stored table, and print the folders that may now be deleted."""
    store = Store(build_session(), options.store)
    for table in store.tables():
        if table.time_column:
            expire(store, table, options.as_of)
        for folder in filter(store.folder.exists, store.retired(table)):
            print(store.folder.url(folder))


def parse_job_arguments(
    job: Callable[..., DataFrame], store_dir: str | None, assignments: Sequence[str]
) -> dict:
    """The keyword arguments for a job, given ``NAME=VALUE`` texts.

    A name is a parameter of the job, or a field of its settings or stream options. ``as_of`` defaults to now.
    """
    texts = {"as_of": datetime.now(UTC).isoformat()}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        texts[name] = text

    def take(kinds: Mapping[str, type]) -> dict:
        return {
            name: _parse_value(name, texts.pop(name), kind)
            for name, kind in kinds.items()
            if name in texts
        }

    arguments = {}
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.name == "store_dir":
            if not store_dir:
                raise SettingsError(f"{job.__name__} writes tables and needs --store")
            arguments["store_dir"] = store_dir
        elif dataclasses.is_dataclass(parameter.annotation):
            fields = take(typing.get_type_hints(parameter.annotation))
            arguments[parameter.name] = dataclasses.replace(parameter.default, **fields)
        else:
            arguments |= take({parameter.name: parameter.annotation})
    if unknown := sorted(texts.keys() - {"as_of"}):
        raise SettingsError(f"{job.__name__} has no parameter {', '.join(unknown)}")
    return arguments


def _parse_value(name: str, text: str, kind: type) -> object:
    if isinstance(kind, types.UnionType):
        kind = typing.get_args(kind)[0]
    readers = {
        bool: lambda text: {"true": True, "false": False}[text.lower()],
        tuple[str, ...]: lambda text: tuple(filter(None, text.split(","))),
        timedelta: lambda text: timedelta(**{_TIME_UNITS[text[-1:]]: float(text[:-1])}),
        datetime: _read_instant,
    }
    try:
        return readers.get(kind, kind)(text)
    except (KeyError, ValueError):
        raise SettingsError(f"{name} cannot be {text!r}") from None


def _read_instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)
