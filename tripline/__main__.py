"""Entry point for ``python -m tripline``."""

import sys

from tripline.cli import main

sys.exit(main())
