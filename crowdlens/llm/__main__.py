"""Command-line interface for the corpus operators: ``python -m crowdlens.llm <query> --data ... --result ...``."""

from __future__ import annotations

import argparse
import inspect
import logging

from crowdlens.llm import queries
from crowdlens.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per query."""
    parser = argparse.ArgumentParser(
        prog="crowdlens.llm", description="Apply one corpus operator to stored tables."
    )
    subparsers = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="folder of the source tables"
            )
            subparser.add_argument(
                "--result", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    return parser


def main() -> None:
    """Run one query in its own Spark session."""
    args = build_parser().parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crowdlens").setLevel(logging.INFO)
    with build_session(f"crowdlens {args.query.__name__}") as spark:
        args.query(spark, args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
