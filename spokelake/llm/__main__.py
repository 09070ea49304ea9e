"""``python -m spokelake.llm QUERY --data FOLDER --output FOLDER`` runs a corpus query."""

import argparse
import inspect
from collections.abc import Sequence

from spokelake.llm.queries import QUERIES
from spokelake.session import build_session
from spokelake.sources.scratch import working_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested query, write its result and clean up its temporary tables."""
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="spokelake.llm",
        description="Prepare a text corpus for training.",
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(query)}" for name, query in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries, metavar="QUERY", help="one of those listed below"
    )
    parser.add_argument(
        "--data", required=True, help="folder with one NAME.parquet per table"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument("--master", help="Spark master, such as local[8]")
    args = parser.parse_args(argv)
    with working_scope():
        queries[args.query](build_session(args.master), args.data).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
