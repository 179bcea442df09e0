"""Entry point for ``python -m forecastlake`` and for ``spark-submit``."""

import sys

from forecastlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
