import sys

from tenderlake.cli import main

sys.exit(main())
