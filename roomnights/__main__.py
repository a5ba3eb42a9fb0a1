"""CLI entry point: run ``python -m roomnights`` or pass this file to ``spark-submit``."""

import sys

from roomnights.cli import main

if __name__ == "__main__":
    sys.exit(main())
