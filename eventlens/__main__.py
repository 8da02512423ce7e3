"""Entry point for ``python -m eventlens`` and ``spark-submit``."""

import sys

from eventlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
