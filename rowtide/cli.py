"""Stream a table's changes, or run one of the built-in jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs import all_jobs
from rowtide.model import (
    DEFAULT_MAX_CHANGES,
    FEED_VERSION,
    FeedConfigError,
    HistoryExpiredError,
)
from rowtide.session import build_session
from rowtide.sources.database import DatabaseFeed
from rowtide.streaming.database import start_database_feed, start_database_mirror
from rowtide.streaming.feed import FeedSettings, start_feed


def main(argv: Sequence[str] | None = None) -> None:
    """Run the rowtide CLI."""
    run_command(_build_parser(), argv)


def add_job_subcommands(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable[..., DataFrame]]
) -> None:
    """Add one subcommand per job to the parser."""
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse and run a command. On invalid config or expired history, print a one-line error and exit with status 2."""
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    try:
        options.pop("action")(build_session(), **options)
    except (FeedConfigError, HistoryExpiredError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _run_feed(spark: SparkSession, **settings) -> None:
    start_feed(spark, FeedSettings(**settings)).awaitTermination()


def _run_database_feed(spark: SparkSession, **settings) -> None:
    start_database_feed(spark, **settings).awaitTermination()


def _run_database_mirror(
    spark: SparkSession, options: dict[str, str], target: dict[str, str], **settings
) -> None:
    start_database_mirror(spark, options, target, **settings).awaitTermination()


def _show_batch(rows: DataFrame, batch_no: int) -> None:
    print(f"Batch {batch_no}")
    rows.orderBy(FEED_VERSION).show(truncate=False)


def _read_database(
    spark: SparkSession,
    options: dict[str, str],
    out: str,
    start: int | None,
    end: int | None,
) -> None:
    DatabaseFeed(spark, options).land(out, start, end)


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, save: str | None, **parameters
) -> None:
    result_df = job(spark, **parameters)
    if save:
        result_df.write.parquet(save)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    stream = argparse.ArgumentParser(add_help=False)
    stream.add_argument(
        "--sink",
        required=True,
        help="the folder that batches of feed rows are appended to",
    )
    stream.add_argument(
        "--checkpoint", required=True, help="the folder in which progress is saved"
    )
    stream.add_argument(
        "--start-version",
        type=int,
        default=argparse.SUPPRESS,
        help="where a new feed begins",
    )
    stream.add_argument(
        "--snapshot-first",
        action="store_true",
        help="begin with a copy of the whole table",
    )
    stream.add_argument(
        "--poll-every", help='such as "10 seconds"; without it, catch up once and end'
    )
    stream.add_argument(
        "--show",
        dest="on_batch",
        action="store_const",
        const=_show_batch,
        help="print some of each batch",
    )
    database = argparse.ArgumentParser(add_help=False)
    database.add_argument(
        "options",
        type=_load_json_options,
        help="a JSON file with url, dbtable, primaryKeyColumns and so on",
    )

    follow = subparsers.add_parser(
        "follow", parents=[stream], help="stream the feed of a log landed as Parquet"
    )
    follow.add_argument("--log", required=True, help="the change log")
    follow.add_argument("--table", required=True, help="the tracked table")
    follow.add_argument(
        "--keys", required=True, help="the table's key columns, as a comma list"
    )
    follow.add_argument(
        "--max-changes",
        type=int,
        default=DEFAULT_MAX_CHANGES,
        help="rows per batch; 0 for no cap",
    )
    follow.set_defaults(action=_run_feed)

    follow_db = subparsers.add_parser(
        "follow-database", parents=[database, stream], help="stream a feed over JDBC"
    )
    follow_db.set_defaults(action=_run_database_feed)

    mirror_db = subparsers.add_parser(
        "mirror-database", parents=[database], help="keep a copy in another database"
    )
    mirror_db.add_argument(
        "target",
        type=_load_json_options,
        help="a JSON file with the copy's url, dbtable and so on",
    )
    mirror_db.add_argument(
        "--folder", required=True, help="the folder for the feed and the progress"
    )
    mirror_db.add_argument(
        "--poll-every", help='such as "10 seconds"; without it, catch up once and end'
    )
    mirror_db.set_defaults(action=_run_database_mirror)

    read_db = subparsers.add_parser(
        "read-database",
        parents=[database],
        help="land a version range of a feed over JDBC",
    )
    read_db.add_argument("--out", required=True, help="a new folder for the feed rows")
    read_db.add_argument(
        "--start",
        type=int,
        help="the version after which the range begins; else all that is retained",
    )
    read_db.add_argument("--end", type=int, help="the last version of the range")
    read_db.set_defaults(action=_read_database)

    add_job_subcommands(
        subparsers.add_parser("run", help="run a ready-made job"), all_jobs()
    )
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add the common job arguments, plus a flag for each optional int, float or str parameter of the job."""
    parser.add_argument("data_dir", help="the folder of the tables")
    parser.add_argument(
        "--save",
        help="write the whole result to this new folder instead of showing some rows",
    )
    hints = typing.get_type_hints(job)
    for name, param in inspect.signature(job).parameters.items():
        param_type, *_ = typing.get_args(hints[name]) or [hints[name]]
        if param_type in (int, float, str) and param.default is not param.empty:
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag,
                type=param_type,
                default=param.default,
                help="default: %(default)s",
            )
    parser.set_defaults(action=partial(_run_job, job))


def _load_json_options(path: str) -> dict[str, str]:
    """Load options from a JSON file, since a password on the command line would be visible in process listings."""
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, json.JSONDecodeError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from None
