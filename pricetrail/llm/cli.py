"""Run a ready-made corpus job over a folder of Parquet tables and store its result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pricetrail.llm import queries
from pricetrail.session import start_session

JOBS = (
    queries.document_quality,
    queries.document_languages,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.near_duplicates,
    queries.document_fingerprints,
    queries.text_likelihoods,
    queries.similar_vectors,
    queries.source_mix,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.job(start_session(), args.data).write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m pricetrail.llm", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result, as Parquet"
        )
    return parser
