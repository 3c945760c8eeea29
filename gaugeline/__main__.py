"""Entry point: run ``python -m gaugeline`` or pass this file to ``spark-submit``."""

import sys

from gaugeline.cli import main

sys.exit(main())
