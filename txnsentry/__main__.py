"""Entry point for ``python -m txnsentry`` and for ``spark-submit``."""

import sys

from txnsentry.cli import main

if __name__ == "__main__":
    sys.exit(main())
