"""Command-line entry point for the text jobs: ``python -m citeflow.llm``."""

import sys

from citeflow.cli import main
from citeflow.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
