"""CLI entry point for ``python -m slotwise`` and ``spark-submit``."""

import sys

from slotwise.cli import main

sys.exit(main())
