"""Entry point for ``python -m claimlake`` and ``spark-submit``."""

import sys

from claimlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
