"""Entry point for ``python -m quern`` and ``spark-submit``."""

from quern.cli import main

if __name__ == "__main__":
    main()
