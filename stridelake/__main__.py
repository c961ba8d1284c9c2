"""Entry point for ``python -m stridelake`` and ``spark-submit``."""

import sys

from stridelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
