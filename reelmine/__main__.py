import sys

from reelmine.cli import main

sys.exit(main())
