"""CLI entry point: ``python -m lakestage`` or ``spark-submit lakestage/__main__.py``."""

import sys

from lakestage.cli import main

if __name__ == "__main__":
    sys.exit(main())
