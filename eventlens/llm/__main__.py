"""Generate a corpus report from a data directory.

python -m eventlens.llm REPORT --data DATA_DIR --output OUTPUT
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from eventlens.llm import queries
from eventlens.session import build_session

REPORTS = (
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.repeated_passages,
    queries.predicted_languages,
    queries.secret_findings,
    queries.source_mix,
    queries.token_counts,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report from the command line."""
    parser = argparse.ArgumentParser(
        "python -m eventlens.llm", description="Write a report on a corpus as Parquet."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        description = report.__doc__ or ""
        subparser = subparsers.add_parser(
            report.__name__,
            help=description.replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="the folder with documents.parquet or embeddings.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.report(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
