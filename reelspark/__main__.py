"""Entry point for ``python -m reelspark`` and ``spark-submit``."""

import sys

from reelspark.cli import main

if __name__ == "__main__":
    sys.exit(main())
