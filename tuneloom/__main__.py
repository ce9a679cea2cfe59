"""Entry point for ``python -m tuneloom`` and ``spark-submit``."""

import sys

from tuneloom.cli import main

sys.exit(main())
