"""CLI entry point for `python -m bourselake` and spark-submit."""

import sys

from bourselake.cli import main

if __name__ == "__main__":
    sys.exit(main())
