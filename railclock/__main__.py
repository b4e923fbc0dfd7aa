"""CLI entry point for ``python -m railclock`` and spark-submit."""

import sys

from railclock.cli import main

if __name__ == "__main__":
    sys.exit(main())
