"""Entry point for `python -m seatloom` and for `spark-submit`."""

import sys

from seatloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
