"""CLI entry point for ``python -m duebook`` and ``spark-submit duebook/__main__.py``."""

import sys

from duebook.cli import main

sys.exit(main())
