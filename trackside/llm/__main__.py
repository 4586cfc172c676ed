"""Command-line interface for the training-data jobs: ``python -m trackside.llm JOB DATA``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trackside.llm import queries
from trackside.scratch import releasing_copies
from trackside.session import build_session

JOBS = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.language_model_scores,
    queries.licence_report,
    queries.simhash_groups,
    queries.token_round_trip,
    queries.packed_sequences,
    queries.balanced_shards,
    queries.top_inner_products,
    queries.approximate_neighbours,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job and show or save its result."""
    parser = argparse.ArgumentParser("python -m trackside.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        job_parser.add_argument("data_dir", help="folder of the input tables")
        job_parser.add_argument(
            "--save", help="write the result to this new folder as Parquet"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trackside").setLevel(logging.INFO)
    with releasing_copies():
        result_df = args.job(spark or build_session(), args.data_dir)
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(truncate=40)


if __name__ == "__main__":
    main()
