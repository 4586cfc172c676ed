"""CLI entry point for ``python -m trackside`` and ``spark-submit``."""

from trackside.cli import main

if __name__ == "__main__":
    main()
