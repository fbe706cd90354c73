"""CLI entry point for ``python -m playcounts`` and ``spark-submit``."""

import sys

from playcounts.cli import main

if __name__ == "__main__":
    sys.exit(main())
