"""Entry point for ``python -m openslip`` and for ``spark-submit``."""

import sys

from openslip.cli import main

if __name__ == "__main__":
    sys.exit(main())
