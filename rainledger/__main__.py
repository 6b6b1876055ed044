"""Entry point for ``python -m rainledger`` and for ``spark-submit``."""

import sys

from rainledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
