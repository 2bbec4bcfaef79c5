"""`python -m learnspark.llm JOB SOURCE OUTPUT` runs one corpus job and writes its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from learnspark.llm import queries
from learnspark.session import build_session
from learnspark.sources.formats import write_table

JOBS = {
    "dedup-passages": queries.deduplicated_passages,
    "dedup-lines": queries.deduplicated_lines,
    "simhash": queries.simhash_groups,
    "spot-signatures": queries.spot_signature_groups,
    "toxicity": queries.toxicity_scores,
    "quality": queries.quality_scores,
    "mix": queries.source_mixture,
    "pack": queries.packed_sequences,
    "count-tokens": queries.token_file_documents,
    "search": queries.nearest_embeddings,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="learnspark.llm")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("source")
        subparser.add_argument("output")
    args = parser.parse_args(argv)
    write_table(JOBS[args.job](build_session(), args.source), args.output)


if __name__ == "__main__":
    main()
