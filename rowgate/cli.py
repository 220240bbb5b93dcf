"""Command-line interface for running a job spec or a built-in query."""

import argparse
import importlib
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from rowgate.errors import SpecError
from rowgate.jobs.intake.landing import run_intake
from rowgate.session import build_session
from rowgate.sources.brokers import FolderBroker, KafkaBroker


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 2 for an invalid spec; other exceptions propagate."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.command(spark, args)
    except SpecError as error:
        print(f"rowgate: {error}", file=sys.stderr)
        return 2
    return 0


def _run_spec(spark: SparkSession, args: argparse.Namespace) -> None:
    report = run_intake(
        spark,
        args.spec,
        args.root,
        args.broker,
        deliveries=dict(args.land),
        hand_offs=dict(args.hand_off),
        run_time=args.run_time,
        strict=args.strict,
    )
    for entry in (*report.skipped, *report.deliveries):
        print(json.dumps(entry._asdict()))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {"root": args.root} if args.root else {}
    result = args.query(spark, args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _read_spec_text(value: str) -> str:
    try:
        return (
            value
            if value.lstrip().startswith("{")
            else Path(value).read_text(encoding="utf-8")
        )
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _resolve_query(value: str) -> Callable:
    area, _, name = value.partition(".")
    package = "rowgate.streaming" if area == "streaming" else f"rowgate.jobs.{area}"
    try:
        return getattr(importlib.import_module(f"{package}.queries"), name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query '{value}'") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowgate")
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run", help="run a job spec and print what each sink delivered"
    )
    run.set_defaults(command=_run_spec)
    run.add_argument(
        "spec", type=_read_spec_text, help="a JSON file, or the JSON text itself"
    )
    run.add_argument(
        "--root", required=True, help="where its paths lie, such as hdfs://host:9000"
    )
    broker_group = run.add_mutually_exclusive_group()
    broker_group.add_argument(
        "--kafka", dest="broker", type=KafkaBroker, metavar="HOST:PORT"
    )
    broker_group.add_argument(
        "--broker-folder", dest="broker", type=FolderBroker, metavar="FOLDER"
    )
    pair_opts = {"nargs": 2, "action": "append", "default": []}
    run.add_argument(
        "--land", metavar=("PATH", "FROM"), help="first copy raw files in", **pair_opts
    )
    run.add_argument(
        "--hand-off", metavar=("PATH", "TO"), help="then copy a folder out", **pair_opts
    )
    run.add_argument(
        "--run-time", type=datetime.fromisoformat, help="stamp this, not the clock"
    )
    run.add_argument("--strict", action="store_true", help="refuse unknown rule names")

    query = subparsers.add_parser(
        "query", help="run a ready query over a folder of tables"
    )
    query.set_defaults(command=_run_query)
    query.add_argument(
        "query", type=_resolve_query, help="area and name, such as feeds.file_audit"
    )
    query.add_argument("data_dir")
    query.add_argument("--root", help="where a job that writes keeps its output")
    query.add_argument(
        "--output", help="a new folder for the result; by default it is shown"
    )
    return parser
