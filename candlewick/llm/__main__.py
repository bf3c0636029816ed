"""Run a built-in corpus query from the command line and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from candlewick.llm import queries
from candlewick.session import create_session

QUERIES = (
    queries.quality_scores,
    queries.source_mix,
    queries.line_dedup,
    queries.secret_spans,
    queries.quality_verdicts,
    queries.repeated_substrings,
    queries.packed_pieces,
    queries.languages,
    queries.near_duplicates,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected query."""
    parser = argparse.ArgumentParser("candlewick.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the corpus tables"
        )
        subparser.add_argument("--output", required=True, help="a new folder")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(create_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
