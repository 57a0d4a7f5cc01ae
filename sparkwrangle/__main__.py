import sys

from sparkwrangle.cli import main

sys.exit(main())
