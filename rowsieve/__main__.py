"""CLI entry point for ``python -m rowsieve`` and ``spark-submit``."""

import sys

from rowsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
