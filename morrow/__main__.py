"""CLI entry point for ``python -m morrow`` and ``spark-submit``."""

from morrow.cli import main

main()
