"""CLI entry point: run ``python -m shelfledger``, or pass this file to ``spark-submit``."""

import sys

from shelfledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
