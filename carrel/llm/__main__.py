"""Command-line entry point for the training data jobs: ``python -m carrel.llm --help``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from carrel.llm import queries
from carrel.session import build_session

JOBS = (
    queries.exact_dedup,
    queries.near_dedup,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.personal_data,
    queries.benchmark_leaks,
    queries.thread_chats,
    queries.warc_captures,
    queries.sentencepiece_tokens,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        "carrel.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        job_parser.add_argument("data_dir", help="folder of the corpus tables")
        job_parser.add_argument("output", help="new folder for the result, in Parquet")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(spark or build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
