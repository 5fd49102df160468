"""Entry point for ``python -m fjordtally`` and for ``spark-submit``."""

import sys

from fjordtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
