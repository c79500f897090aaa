"""Run a corpus job on a directory of tables and write the result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from breachlake.llm import queries
from breachlake.session import build_session

JOBS = (
    queries.document_token_counts,
    queries.page_url_verdicts,
    queries.document_quality_verdicts,
    queries.document_quality_scores,
    queries.near_duplicate_documents,
    queries.embedding_duplicates,
    queries.repeated_passage_removal,
    queries.source_mix,
    queries.packed_sequences,
    queries.exported_token_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m breachlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--source-dir",
            required=True,
            help="the folder with the tables, each as <name>.parquet",
        )
        subparser.add_argument(
            "--result", required=True, help="a new folder for the resulting table"
        )
        if job is queries.exported_token_ids:
            subparser.add_argument(
                "--output-dir", required=True, help="a new folder for the token files"
            )
        subparser.set_defaults(job=job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    job(SparkSession.getActiveSession() or build_session(), **options).write.parquet(
        result_path
    )


if __name__ == "__main__":
    main()
