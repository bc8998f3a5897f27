"""Rank pages by view time and audience, in batch or on streams."""

import argparse
import inspect
import logging
import signal
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import timedelta

from viewrank.catalog import REPORTS, STREAM_JOBS, TABLE_JOBS
from viewrank.functions.windows import RANKING_WINDOWS, Hopping
from viewrank.operators.ranking import LIST_LENGTH
from viewrank.plans.rankings import top_pages
from viewrank.schemas import SchemaMismatchError
from viewrank.session import create_session
from viewrank.settings import Settings, SettingsError
from viewrank.streaming.job import StreamJob


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exit with status 2 on invalid arguments, settings or input schemas."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("viewrank").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (SettingsError, SchemaMismatchError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _run_stream_job(arguments: argparse.Namespace) -> None:
    settings = Settings.load(arguments.settings, arguments.environment)
    job = STREAM_JOBS[arguments.name](create_session(arguments.name), settings)
    with _stop_on_signals(job):
        if arguments.once:
            job.run_once()
        else:
            job.serve()


def _run_report(arguments: argparse.Namespace) -> None:
    REPORTS[arguments.name](
        create_session(arguments.name), arguments.topics
    ).write.parquet(arguments.output)


def _run_table_job(arguments: argparse.Namespace) -> None:
    TABLE_JOBS[arguments.name](
        create_session(arguments.name), arguments.topics, arguments.output
    ).show()


def _run_ranking(arguments: argparse.Namespace) -> None:
    if arguments.advance > arguments.window:
        raise SettingsError("the advance exceeds the window")
    windows = Hopping(
        timedelta(seconds=arguments.window), timedelta(seconds=arguments.advance)
    )
    top_pages(
        create_session("rank"), arguments.topics, windows, arguments.length
    ).write.parquet(arguments.output)


@contextmanager
def _stop_on_signals(job: StreamJob) -> Iterator[None]:
    old_handlers = {
        sig: signal.signal(sig, lambda *_: job.request_stop())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError(f"{text} is not a positive whole number")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="viewrank", description=__doc__)
    commands = parser.add_subparsers(required=True)

    batch = argparse.ArgumentParser(add_help=False)
    batch.add_argument(
        "--topics",
        required=True,
        help="the folder that holds the topics as NAME.parquet",
    )
    batch.add_argument("--output", required=True, help="the folder to write to")

    streaming = argparse.ArgumentParser(add_help=False)
    streaming.add_argument(
        "--settings", required=True, help="a TOML file like conf/example.toml"
    )
    streaming.add_argument(
        "--environment", required=True, help="the environment in that file"
    )
    streaming.add_argument(
        "--once", action="store_true", help="stop after what has arrived so far"
    )

    def add_command(
        command: str,
        help_text: str,
        jobs: Mapping,
        parent: argparse.ArgumentParser,
        run: object,
    ) -> None:
        subparsers = commands.add_parser(command, help=help_text).add_subparsers(
            dest="name", metavar="NAME", required=True
        )
        for name, job in jobs.items():
            summary = inspect.getdoc(job).splitlines()[0]
            subparsers.add_parser(
                name, help=summary, description=summary, parents=[parent]
            ).set_defaults(run=run)

    add_command(
        "stream", "run a streaming job", STREAM_JOBS, streaming, _run_stream_job
    )
    add_command("report", "write a report to a new folder", REPORTS, batch, _run_report)
    add_command(
        "maintain",
        "run a batch job that keeps tables",
        TABLE_JOBS,
        batch,
        _run_table_job,
    )

    rank = commands.add_parser(
        "rank", help="rank pages over windows of any size", parents=[batch]
    )
    rank.add_argument(
        "--window",
        type=_parse_positive_int,
        default=RANKING_WINDOWS.size.seconds,
        metavar="SECONDS",
    )
    rank.add_argument(
        "--advance",
        type=_parse_positive_int,
        default=RANKING_WINDOWS.advance.seconds,
        metavar="SECONDS",
    )
    rank.add_argument(
        "--length", type=_parse_positive_int, default=LIST_LENGTH, metavar="PAGES"
    )
    rank.set_defaults(run=_run_ranking)
    return parser
