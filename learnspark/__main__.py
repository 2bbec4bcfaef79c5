import sys

from learnspark.cli import main

sys.exit(main())
