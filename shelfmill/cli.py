"""Command-line interface. Run it with ``python -m shelfmill``, or pass ``__main__.py`` to spark-submit."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfmill.crawl.review_walks import ReviewPolicy
from shelfmill.jobs.full_crawl import STAGES, Crawl
from shelfmill.lake import CONFIG_SETTING, Lake, read_config
from shelfmill.plans.registry import all_queries
from shelfmill.plans.views import CATALOG_SETTING
from shelfmill.scratch import temporary_scratch
from shelfmill.session import build_session, overriding
from shelfmill.streaming.assembly import STREAMS, build_stream
from shelfmill.streaming.base import LandingZone


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = {CONFIG_SETTING: arguments.config, CATALOG_SETTING: arguments.catalog}
    with overriding(spark, {key: value for key, value in settings.items() if value}):
        result = all_queries()[arguments.name](spark, arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _run_crawl(spark: SparkSession, arguments: argparse.Namespace) -> None:
    config = read_config(arguments.config)
    policy = ReviewPolicy(**config.get("reviews", {}))
    Crawl(Lake.from_config(spark, config), arguments.data, policy).run(
        arguments.stage or STAGES
    )


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    lake = Lake.from_config(spark, read_config(arguments.config))
    landing_zone = LandingZone(arguments.landing)
    stream = build_stream(STREAMS[arguments.name], lake, landing_zone, arguments.data)
    stream.start(arguments.interval).awaitTermination()


def _validate_config_path(path: str) -> str:
    """Validate the config file so that errors surface before a Spark session is started."""
    try:
        read_config(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return path


def _build_parser() -> argparse.ArgumentParser:
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument("--data", required=True, help="folder of the input tables")
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--config",
        required=True,
        type=_validate_config_path,
        help="TOML file that describes the lake",
    )

    parser = argparse.ArgumentParser(
        prog="shelfmill", description="Turn store crawls into tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    query_parser = subparsers.add_parser(
        "query", parents=[data_parser], help="run one query"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--config",
        type=_validate_config_path,
        help="lake for a job to write to, instead of scratch",
    )
    query_parser.add_argument(
        "--catalog",
        choices=("raw", "transformed"),
        help="read the catalog from this zone of the lake",
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, rows are shown",
    )
    query_parser.set_defaults(run=_run_query)

    crawl_parser = subparsers.add_parser(
        "crawl",
        parents=[data_parser, lake_parser],
        help="fill a lake from the response logs",
    )
    crawl_parser.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; repeatable",
    )
    crawl_parser.set_defaults(run=_run_crawl)

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[data_parser, lake_parser],
        help="keep a table current as files land",
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder of files per input table",
    )
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when nothing is left"
    )
    stream_parser.set_defaults(run=_run_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28}{query.__doc__}")
        return
    with temporary_scratch():
        arguments.run(build_session(), arguments)
