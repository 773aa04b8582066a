import sys

from cartloom.cli import main

sys.exit(main())
