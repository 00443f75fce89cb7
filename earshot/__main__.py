"""CLI entry point for `python -m earshot` and spark-submit."""

from earshot.cli import main

main()
