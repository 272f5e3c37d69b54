"""CLI entry point for ``python -m restitch`` and ``spark-submit``."""

import sys

from restitch.cli import main

sys.exit(main())
