"""CLI entry point. Run ``python -m dosetally`` or pass this file to ``spark-submit``."""

import sys

from dosetally.cli import main

if __name__ == "__main__":
    sys.exit(main())
