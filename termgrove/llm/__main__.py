"""``python -m termgrove.llm QUERY --data-dir DIR --output DIR`` writes one corpus query's result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from termgrove.llm import queries
from termgrove.session import build_session

QUERIES = (
    queries.simhash_groups,
    queries.source_mix,
    queries.quality_scores,
    queries.token_counts,
    queries.toxicity_scores,
    queries.benchmark_leaks,
    queries.texts_without_boilerplate,
    queries.url_verdicts,
    queries.embedding_groups,
    queries.document_languages,
    queries.embedding_clusters,
    queries.whitened_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="termgrove.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0].replace("``", "")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="folder of the input tables; never changed",
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    arguments = parser.parse_args(argv)
    arguments.query(build_session(), arguments.data_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
