import sys

from cardmart.cli import main

sys.exit(main())
