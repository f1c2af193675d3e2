"""Entry point for ``python -m ledgerload``."""

import sys

from ledgerload.cli import main

if __name__ == "__main__":
    sys.exit(main())
