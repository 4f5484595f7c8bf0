"""Run one corpus operator on its table in a data directory and write the full result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from dosetally.llm.queries import QUERIES
from dosetally.session import build_session
from dosetally.sources.paths import require_new_path


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = ArgumentParser(prog="dosetally.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("data_dir", help="the folder of Parquet tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = build_session()
    output_path = require_new_path(spark, options.output)
    options.query(spark, options.data_dir).write.parquet(output_path)


if __name__ == "__main__":
    main()
