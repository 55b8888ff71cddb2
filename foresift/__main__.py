"""Entry point for ``python -m foresift`` and for ``spark-submit``."""

import sys

from foresift.cli import main

if __name__ == "__main__":
    sys.exit(main())
