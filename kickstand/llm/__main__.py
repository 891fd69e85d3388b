"""Apply one corpus operator to a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kickstand.llm import queries
from kickstand.session import build_session, local_settings

JOBS = {
    "languages": queries.document_languages,
    "neighbours": queries.nearest_embeddings,
    "contamination": queries.benchmark_contamination,
    "extract": queries.page_texts,
    "toxicity": queries.document_toxicity,
    "chats": queries.formatted_chats,
    "duplicates": queries.near_duplicate_documents,
    "urls": queries.url_verdicts,
    "pack": queries.packed_documents,
    "quality": queries.document_quality,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kickstand.llm", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="run on this machine, tuned for small data"
    )
    subparsers = parser.add_subparsers(required=True, dest="job", metavar="job")
    for name, query in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("corpus", help="the folder that holds the tables")
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        settings=local_settings() if args.local else None
    )
    JOBS[args.job](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
