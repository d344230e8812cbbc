"""CLI entry point. Run with ``python -m obsflow`` or pass this file to ``spark-submit``."""

import sys

from obsflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
