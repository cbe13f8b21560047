"""Entry point for ``python -m termgrove`` and ``spark-submit``."""

import sys

from termgrove.cli import main

if __name__ == "__main__":
    sys.exit(main())
