"""Entry point for ``python -m spokelake`` and ``spark-submit``."""

import sys

from spokelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
