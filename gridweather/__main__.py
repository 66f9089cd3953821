import sys

from gridweather.cli import main

sys.exit(main())
