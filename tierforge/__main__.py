"""CLI entry point for ``python -m tierforge`` and ``spark-submit``."""

import sys

from tierforge.cli import main

sys.exit(main())
