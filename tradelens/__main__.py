"""Entry point for `python -m tradelens` and `spark-submit`."""

import sys

from tradelens.cli import main

if __name__ == "__main__":
    sys.exit(main())
