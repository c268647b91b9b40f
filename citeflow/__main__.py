"""Entry point for ``python -m citeflow`` and ``spark-submit``."""

import sys

from citeflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
