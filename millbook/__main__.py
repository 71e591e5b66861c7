"""CLI entry point for `python -m millbook` and `spark-submit millbook/__main__.py`."""

import sys

from millbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
