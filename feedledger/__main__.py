"""CLI entry point. Run ``python -m feedledger`` or pass this file to ``spark-submit``."""

import sys

from feedledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
