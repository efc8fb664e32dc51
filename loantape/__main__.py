"""CLI entry point for `python -m loantape` and `spark-submit`."""

import sys

from loantape.cli import main

if __name__ == "__main__":
    sys.exit(main())
