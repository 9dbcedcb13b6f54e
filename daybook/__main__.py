"""CLI entry point. Run ``python -m daybook --help``, or pass this file to ``spark-submit``."""

import sys

from daybook.cli import main

sys.exit(main())
