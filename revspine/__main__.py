"""Entry point for ``python -m revspine`` and ``spark-submit``."""

import sys

from revspine.cli import main

if __name__ == "__main__":
    sys.exit(main())
