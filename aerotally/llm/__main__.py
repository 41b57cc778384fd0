"""Apply a corpus operator to a data directory and write its report as Parquet."""

import inspect
from argparse import ArgumentParser

from aerotally.llm import queries
from aerotally.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Run the named query."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = ArgumentParser(prog="aerotally.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "data", help="folder with documents.parquet and the other corpus tables"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
