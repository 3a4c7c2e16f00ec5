"""Command-line interface for the corpus operators: `python -m bourselake.llm --help`."""

import sys
from collections.abc import Sequence

from bourselake.cli import build_command_parser, run_command
from bourselake.llm import reports

COMMANDS = (
    reports.url_verdicts,
    reports.quality_scores,
    reports.simhash_duplicates,
    reports.embedding_duplicates,
    reports.line_deduplicated_texts,
    reports.passage_deduplicated_texts,
    reports.repeated_passages,
    reports.benchmark_leaks,
    reports.source_mix,
    reports.shard_index,
    reports.token_file_index,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one operator on the tables in a folder, using the production settings."""
    return run_command(
        build_command_parser(
            "bourselake.llm", "Prepare a text corpus for training.", COMMANDS
        ),
        argv,
    )


if __name__ == "__main__":
    sys.exit(main())
