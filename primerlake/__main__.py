"""Entry point for `python -m primerlake` and for spark-submit."""

import sys

from primerlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
