"""Run one corpus job and write its rows: `python -m skyledger.llm --help`."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from skyledger.llm.bpe import bpe_digests
from skyledger.llm.fingerprints import document_fingerprints
from skyledger.llm.jaccard_join import near_duplicate_groups
from skyledger.llm.language_model import language_model_scores
from skyledger.llm.packing import packed_sequences
from skyledger.llm.page_differencing import page_texts
from skyledger.llm.quality_classifier import quality_scores
from skyledger.llm.quality_rules import quality_verdicts
from skyledger.llm.sharding import document_shards
from skyledger.llm.token_counts import count_tokens
from skyledger.session import build_session

JOBS = (
    page_texts,
    quality_verdicts,
    quality_scores,
    language_model_scores,
    near_duplicate_groups,
    bpe_digests,
    packed_sequences,
    document_shards,
    document_fingerprints,
)


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="skyledger.llm", description="Prepare text for language-model training."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(job: Callable[..., DataFrame], data: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        added.add_argument("--data", required=True, help=f"the folder of {data}")
        added.add_argument(
            "--output", required=True, help="the new Parquet folder for the result"
        )
        added.set_defaults(job=job)
        return added

    for job in JOBS:
        command(job, "the documents, labels and pages tables")
    counting = command(count_tokens, "flat token files")
    counting.add_argument(
        "--separator", type=int, required=True, help="the id that ends a document"
    )
    counting.add_argument(
        "--id-type", default="<u2", help="the NumPy type of an id, such as '<u4'"
    )
    options = vars(parser.parse_args(arguments))
    job, data_dir, output = map(options.pop, ("job", "data", "output"))
    job(build_session(), data_dir, **options).write.parquet(output)


if __name__ == "__main__":
    main()
