"""CLI entry point for ``python -m signalyard`` and spark-submit."""

import sys

from signalyard.cli import main

if __name__ == "__main__":
    sys.exit(main())
