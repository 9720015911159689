"""Entry point for ``python -m listwright`` and ``spark-submit``."""

import sys

from listwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
