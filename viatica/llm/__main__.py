"""Command-line interface for the corpus operators: ``python -m viatica.llm QUERY --data FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from viatica.llm import queries
from viatica.session import start_session

QUERIES = (
    queries.document_shards,
    queries.document_fingerprints,
    queries.packed_sequences,
    queries.personal_data_spans,
    queries.page_main_texts,
    queries.source_mixture,
    queries.document_quality,
    queries.repeated_passage_removal,
    queries.document_languages,
    queries.near_duplicate_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="viatica.llm", description="Prepare a text corpus for model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data",
            required=True,
            metavar="FOLDER",
            help="holds documents.parquet or pages.parquet",
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result to this new folder"
        )
    args = parser.parse_args(argv)
    result = args.query(start_session(), args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
