"""Entry point for ``python -m trackfeed <job> --option value ...`` and ``spark-submit``."""

from trackfeed.cli.parser import main

if __name__ == "__main__":
    main()
