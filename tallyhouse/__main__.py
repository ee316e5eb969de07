"""Entry point for ``python -m tallyhouse``. Can also be passed to ``spark-submit`` as a script."""

import sys

from tallyhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
