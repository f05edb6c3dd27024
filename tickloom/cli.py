"""Command-line interface for running queries, streams, mart refreshes and ad hoc SQL."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickloom import catalog
from tickloom.plans.models.build import BuildFailed, publish_models, register_marts
from tickloom.plans.quality.checks import ChecksFailed, require_passed
from tickloom.plans.quality.refresh import (
    monitored_refresh,
    require_healthy,
    run_data_tests,
    quarantine_incomplete_snapshots,
)
from tickloom.plans.serving import responses
from tickloom.plans.serving.lookups import SymbolNotFound
from tickloom.session import build_session
from tickloom.sources import raw, topics
from tickloom.sources.schemas import MissingColumnsError
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import alerts, ingest, runner

_ARG_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
_PACES = {"live": runner.LIVE, "catch-up": runner.CATCH_UP, "backlog": runner.BACKLOG}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a check, model build or lookup failed."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    try:
        args.carry_out(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (BuildFailed, ChecksFailed, MissingColumnsError, SymbolNotFound) as error:
        print(f"tickloom: {error}", file=sys.stderr)
        return 1
    return 0


def _list_queries() -> None:
    for subject, queries in catalog.QUERIES_BY_SUBJECT.items():
        print(subject)
        for name, query in queries.items():
            print(f"  {name:30}{catalog.summary(query)}")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    query = catalog.QUERIES[args.query]
    options = {option.name: getattr(args, option.name) for option in _options(query)}
    _output_result(query(spark, args.data_dir, **options), args)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    options = dict(args.source_option)
    if args.starting_offsets:
        options["starting_offsets"] = args.starting_offsets
    if args.kafka_servers:
        feeds = topics.kafka_feeds(args.kafka_servers, **options)
    else:
        feeds = topics.folder_feeds(args.data_dir, **options)
    warehouse = Warehouse(spark, args.warehouse_dir)
    ingest.run_streams(feeds, warehouse, _PACES[args.pace], args.streams)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse_dir)

    def read_source(name: str) -> DataFrame:
        source_df = warehouse.read_source(name)
        if args.quarantine and name == "raw_trade_metrics":
            return quarantine_incomplete_snapshots(source_df, warehouse)
        return source_df

    report = monitored_refresh(
        read_source, warehouse, args.as_of or datetime.now(timezone.utc)
    )
    _output_result(report, args)
    require_healthy(report)
    if args.test_against:
        test_results = run_data_tests(
            warehouse, raw.tracked_symbols(spark, args.test_against)
        )
        require_passed(test_results)
    if args.schema:
        register_marts(warehouse, args.schema)
    if args.baselines:
        alerts.store_baselines(warehouse.read_source("raw_trade_metrics"), warehouse)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse_dir)
    ingest.register_stream_views(warehouse)
    publish_models(warehouse)
    _output_result(spark.sql(args.statement), args)


def _list_obsolete_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    for path in Warehouse(spark, args.warehouse_dir).obsolete_paths():
        print(path)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest.compact_stream_tables(Warehouse(spark, args.warehouse_dir))


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.out is None:
        df.show(args.show, truncate=False)
    elif args.format == "json":
        responses.to_json_lines(df).write.text(args.out)
    else:
        df.write.save(args.out, args.format, header=True)


def _options(query: catalog.Query) -> list[inspect.Parameter]:
    """Return the parameters of ``query``, excluding the session and the data directory."""
    return list(inspect.signature(query, eval_str=True).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    option_type, *_ = typing.get_args(option.annotation) or [option.annotation]
    if option_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parse = _ARG_PARSERS.get(option_type, option_type)
        parser.add_argument(
            flag, type=parse, default=option.default, help="default: %(default)s"
        )


def _build_parser() -> argparse.ArgumentParser:
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--out", help="write all rows to this new folder instead of showing some"
    )
    output_args.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    output_args.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="default: 50"
    )
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse-dir", required=True, help="holds tables and checkpoints"
    )

    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market tick analytics on Spark."
    )
    parser.add_argument(
        "--master", help="a Spark master URL; not needed under spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe the queries")

    run = commands.add_parser("run", help="run a query on the tables of a data folder")
    run.set_defaults(carry_out=_run)
    queries = run.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, query in catalog.QUERIES.items():
        query_parser = queries.add_parser(
            name, parents=[output_args], description=inspect.getdoc(query)
        )
        query_parser.add_argument(
            "--data-dir", required=True, help="holds the input tables"
        )
        for option in _options(query):
            _add_option(query_parser, option)

    stream = commands.add_parser(
        "stream", parents=[warehouse_args], help="fill a warehouse from topics"
    )
    stream.set_defaults(carry_out=_run_stream)
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--kafka-servers", help="the bootstrap servers of a Kafka cluster"
    )
    source.add_argument("--data-dir", help="holds the topics as Parquet")
    stream.add_argument(
        "--starting-offsets",
        help="of a new stream; default: latest on Kafka, earliest in a folder",
    )
    stream.add_argument(
        "--source-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option of Spark's Kafka or file source, such as maxOffsetsPerTrigger",
    )
    stream.add_argument("--pace", choices=_PACES, default="live")
    stream.add_argument(
        "--streams", nargs="+", choices=ingest.STREAMS, default=ingest.MAIN_STREAMS
    )

    refresh = commands.add_parser(
        "refresh",
        parents=[warehouse_args, output_args],
        help="check a warehouse, then rebuild its marts",
    )
    refresh.set_defaults(carry_out=_run_refresh)
    refresh.add_argument("--as-of", type=datetime.fromisoformat, help="default: now")
    refresh.add_argument(
        "--quarantine", action="store_true", help="set incomplete metrics aside"
    )
    refresh.add_argument(
        "--test-against",
        metavar="DATA_DIR",
        help="also run the data tests, with the tracked symbols of this data folder",
    )
    refresh.add_argument(
        "--schema", help="show the new marts in this schema of Spark's catalog"
    )
    refresh.add_argument(
        "--baselines", action="store_true", help="renew the alert baselines too"
    )

    sql = commands.add_parser(
        "sql", parents=[warehouse_args, output_args], help="query a warehouse's tables"
    )
    sql.set_defaults(carry_out=_run_sql)
    sql.add_argument("statement")

    maintenance_commands = {
        "compact": (
            _run_compact,
            "merge the commits of each stream's table; stop the streams first",
        ),
        "obsolete": (
            _list_obsolete_paths,
            "print the folders that no new reader needs, for clearing",
        ),
    }
    for name, (handler, help_text) in maintenance_commands.items():
        commands.add_parser(
            name, parents=[warehouse_args], help=help_text
        ).set_defaults(carry_out=handler)
    return parser
