"""CLI entry point for ``python -m barloom`` and ``spark-submit barloom/__main__.py``."""

import sys

from barloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
