"""Toll-road analytics on Spark: replay or stream report files, load them, or run a named query."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from milepost.jobs import answering, loading, statistics
from milepost.plans.catalog import named_queries
from milepost.rules import Rules
from milepost.session import build_session
from milepost.streaming.files import start_answering_files
from milepost.streaming.outlet import await_queries

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)
    args.command(build_session(args.master), args)


def _run_replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay recorded report files and overwrite the output directory with answer lines."""
    answering.replay_files(
        spark,
        args.input,
        args.history,
        args.output,
        rejects_path=args.rejects,
        rules=_rules(args),
        single_file=args.single_file,
        print_answers=args.print,
    )


def _run_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream report files as they arrive in a directory, resuming from the last checkpoint."""
    query = start_answering_files(
        spark,
        args.input,
        args.history,
        args.output,
        state_path=args.state,
        rejects_path=args.rejects,
        interval_s=None if args.catch_up else args.interval,
        partitions=args.partitions,
        run_start=args.run_start,
        stamped=args.stamped,
        rules=_rules(args),
        print_answers=args.print,
    )
    await_queries(query)


def _run_load_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load report files into a Parquet table and quarantine malformed lines."""
    loading.load_reports(spark, args.input, args.output, args.rejects)


def _run_load_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load toll-history files into a Parquet table of daily totals, rejecting malformed files."""
    loading.load_history(spark, args.input, args.output, args.rejects)


def _run_statistics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute vehicle counts and average velocities from report files and write them as CSV."""
    statistics.write_segment_statistics(spark, args.input, args.output)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a directory of Parquet tables."""
    result = named_queries()[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "milepost", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    replay = add_command("replay", _run_replay, "input", "history", "output")
    _add_answer_options(replay)
    replay.add_argument(
        "--single-file", action="store_true", help="write one file, in one task"
    )

    live = add_command("live", _run_live, "input", "history", "output")
    _add_answer_options(live)
    live.add_argument("--state", metavar="PATH", help="default: OUTPUT-state")
    live.add_argument(
        "--interval", type=float, default=5, help="seconds between micro-batches"
    )
    live.add_argument(
        "--catch-up", action="store_true", help="stop when all files are answered"
    )
    live.add_argument(
        "--partitions", type=int, metavar="N", help="default: the session's"
    )
    arrival = live.add_mutually_exclusive_group()
    arrival.add_argument(
        "--stamped", action="store_true", help="lines begin with their arrival"
    )
    arrival.add_argument(
        "--run-start",
        type=int,
        metavar="UNIX_TIME",
        help="second 0, from which file times are counted; default: the job's first start",
    )

    add_command("load-reports", _run_load_reports, "input", "output", "rejects")
    add_command("load-history", _run_load_history, "input", "output", "rejects")
    add_command("statistics", _run_statistics, "input", "output")

    query = add_command("query", _run_query, "input")
    query.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument(
        "--output", metavar="PATH", help="a new Parquet folder; default: show some"
    )
    return parser


def _add_answer_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rejects", metavar="PATH", help="default: OUTPUT-rejects")
    parser.add_argument("--print", action="store_true", help="also print the answers")
    rules = parser.add_argument_group("rules", "see milepost.Rules")
    for rule in fields(Rules):
        flag = "--" + rule.name.replace("_", "-")
        if rule.type is bool:
            rules.add_argument(flag, action="store_true")
        else:
            rules.add_argument(
                flag, type=int, default=rule.default, metavar=str(rule.default)
            )


def _rules(args: argparse.Namespace) -> Rules:
    return Rules(**{rule.name: getattr(args, rule.name) for rule in fields(Rules)})
