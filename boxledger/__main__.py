"""CLI entry point for ``python -m boxledger`` and ``spark-submit``."""

from boxledger.cli import main

if __name__ == "__main__":
    main()
