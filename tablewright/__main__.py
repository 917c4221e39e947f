"""CLI entry point for ``python -m tablewright`` and ``spark-submit``."""

from tablewright.cli import main

main()
