"""CLI entry point. Run ``python -m landfall`` or pass this file to ``spark-submit``."""

import sys

from landfall.cli import main

if __name__ == "__main__":
    sys.exit(main())
