import sys

from cellmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
