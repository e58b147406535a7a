"""Entry point for ``python -m tallyshire`` and for ``spark-submit``."""

from tallyshire.cli import main

if __name__ == "__main__":
    main()
