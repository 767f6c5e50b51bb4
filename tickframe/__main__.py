"""Entry point for ``python -m tickframe`` and ``spark-submit``."""

from tickframe.cli import main

main()
