"""Entry point for `python -m ladlework` and for `spark-submit`."""

import sys

from ladlework.cli import main

if __name__ == "__main__":
    sys.exit(main())
