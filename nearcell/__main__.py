"""CLI entry point for `python -m nearcell` and `spark-submit`."""

import sys

from nearcell.cli import main

if __name__ == "__main__":
    sys.exit(main())
