import sys

from cardtide.cli import main

sys.exit(main())
