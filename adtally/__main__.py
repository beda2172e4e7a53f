"""Entry point for ``python -m adtally`` and ``spark-submit``."""

import sys

from adtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
