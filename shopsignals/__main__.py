"""CLI entry point for ``python -m shopsignals`` and ``spark-submit``."""

import sys

from shopsignals.cli import main

if __name__ == "__main__":
    sys.exit(main())
