"""Entry point for `python -m matchloom` and spark-submit."""

import sys

from matchloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
