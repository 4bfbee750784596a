"""Command-line interface. Run ``python -m dialtally --help`` to list the commands."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from dialtally.plans import report, upkeep
from dialtally.plans.account import AccountSources
from dialtally.plans.catalog import discover_queries
from dialtally.plans.ingest import extract_sources
from dialtally.session import build_session
from dialtally.settings import Settings
from dialtally.sources.database import Database
from dialtally.sources.layouts import SourceError
from dialtally.streaming.job import await_all

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.run is _run_refresh
        and options.name == "agent-funnel"
        and options.load_id is None
    ):
        parser.error("refresh agent-funnel needs --load-id")
    try:
        options.run(options)
    except (SourceError, FileExistsError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _list_queries(_: Namespace) -> None:
    for name, query_fn in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query_fn).splitlines()[0]}")


def _run_query(options: Namespace) -> None:
    df = discover_queries()[options.name](
        build_session(), options.tables, _load_settings(options)
    )
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _run_extract(options: Namespace) -> None:
    database = (
        Database(**json.loads(options.database.read_text()))
        if options.database
        else None
    )
    spark = build_session()
    settings = _load_settings(options)
    extract_sources(
        spark, options.tables, options.output, settings, database, options.workbooks
    ).show(truncate=False)


def _run_publish(options: Namespace) -> None:
    published = report.publish(_open_account(options), options.output, options.run_id)
    published.contents().show(truncate=False)


def _run_stream(options: Namespace) -> None:
    account = _open_account(options)
    await_all(
        upkeep.start_stream(
            options.name, account, options.inbox, options.output, options.every
        )
    )


def _run_refresh(options: Namespace) -> None:
    upkeep.refresh_store(
        options.name, _open_account(options), options.output, options.load_id
    )


def _open_account(options: Namespace) -> AccountSources:
    return AccountSources.open(build_session(), options.tables, _load_settings(options))


def _load_settings(options: Namespace) -> Settings:
    overrides = json.loads(options.settings.read_text()) if options.settings else {}
    return Settings.from_dict({**overrides, "run_date": options.run_date.isoformat()})


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="dialtally", description="Contact-centre analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name the queries").set_defaults(
        run=_list_queries
    )

    def add_command(
        name: str, run: Callable[[Namespace], None], help_text: str
    ) -> ArgumentParser:
        cmd = subparsers.add_parser(name, help=help_text)
        cmd.add_argument("--tables", required=True, help="folder of <table>.parquet")
        cmd.add_argument(
            "--run-date", required=True, type=date.fromisoformat, help="yyyy-mm-dd"
        )
        cmd.add_argument(
            "--settings", type=Path, help="JSON file of settings to override"
        )
        cmd.set_defaults(run=run)
        return cmd

    query = add_command("query", _run_query, "run one query")
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )

    extract = add_command(
        "extract", _run_extract, "copy the sources, and the lookups in --tables"
    )
    extract.add_argument(
        "--database", type=Path, help="JSON file: url, options, tables, ranges"
    )
    extract.add_argument(
        "--workbooks", help="folder of <source>/*.xlsx to fall back on"
    )
    extract.add_argument("--output", required=True, help="new folder of tables")

    publish = add_command("publish", _run_publish, "publish the report")
    publish.add_argument("--output", required=True, help="the report's folder")
    publish.add_argument(
        "--run-id", help="name of this run; give it again to resume the run"
    )

    stream = add_command("stream", _run_stream, "start or resume a streaming job")
    stream.add_argument("name", choices=upkeep.STREAMS)
    stream.add_argument("--inbox", required=True, help="folder in which files arrive")
    stream.add_argument(
        "--output", required=True, help="the job's tables and checkpoints"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch every so often: '5 minutes'"
    )

    refresh = add_command("refresh", _run_refresh, "bring a stored table up to date")
    refresh.add_argument("name", choices=upkeep.STORES)
    refresh.add_argument("--output", required=True, help="the table's folder")
    refresh.add_argument(
        "--load-id", type=int, help="for agent-funnel: this load's own number"
    )
    return parser
