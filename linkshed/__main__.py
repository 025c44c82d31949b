"""CLI entry point. Run ``python -m linkshed``, or pass this file to ``spark-submit``."""

from linkshed.cli import main

main()
