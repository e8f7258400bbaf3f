"""CLI entry point. Run with `python -m pagetally` or pass this file to `spark-submit`."""

import sys

from pagetally.cli import main

if __name__ == "__main__":
    sys.exit(main())
