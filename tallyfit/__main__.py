"""CLI entry point for ``python -m tallyfit`` and ``spark-submit``."""

import sys

from tallyfit.cli import main

if __name__ == "__main__":
    sys.exit(main())
