"""Entry point for ``python -m fundloom`` and for ``spark-submit``."""

import sys

from fundloom.cli import main

sys.exit(main())
