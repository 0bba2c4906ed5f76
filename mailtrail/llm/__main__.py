"""Run one corpus operator on a directory of tables and write the result as Parquet."""

import argparse
import inspect

from mailtrail.llm import queries
from mailtrail.session import job_session

COMMANDS = {
    "search": queries.nearest_embeddings,
    "near-duplicates": queries.near_duplicates,
    "archive-round-trip": queries.archive_round_trip,
    "quality": queries.quality_verdicts,
    "urls": queries.url_verdicts,
    "main-text": queries.page_texts,
    "mix": queries.mixture_draws,
    "personal-data": queries.personal_data,
    "licenses": queries.license_findings,
    "pack": queries.packed_sequences,
}


def main() -> None:
    parser = argparse.ArgumentParser(prog="mailtrail.llm", description=__doc__)
    command_parsers = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, query in COMMANDS.items():
        subparser = command_parsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument(
            "tables", help="the folder with documents, pages and embeddings"
        )
        subparser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args()
    spark = job_session(f"mailtrail.llm {options.command}")
    COMMANDS[options.command](spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
