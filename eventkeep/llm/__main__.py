"""Run a predefined corpus query: ``python -m eventkeep.llm <query> <datasets> <output>``."""

import argparse
import inspect
from collections.abc import Sequence

from eventkeep.llm import queries
from eventkeep.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventkeep.llm", description=queries.__doc__)
    parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(name, help=query.__doc__.splitlines()[0])
            subparser.add_argument(
                "datasets", help="the folder with documents.parquet and the like"
            )
            subparser.add_argument(
                "output", help="a new folder for the result, as Parquet"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(build_session(args.master), args.datasets)
    result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
