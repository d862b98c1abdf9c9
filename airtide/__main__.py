"""Entry point for ``python -m airtide`` and for spark-submit."""

import sys

from airtide.cli import main

sys.exit(main())
