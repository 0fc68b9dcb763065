"""CLI entry point for ``python -m candlemill`` and ``spark-submit``."""

import sys

from candlemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
