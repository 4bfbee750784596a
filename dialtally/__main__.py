"""Entry point for ``python -m dialtally`` and ``spark-submit``."""

import sys

from dialtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
