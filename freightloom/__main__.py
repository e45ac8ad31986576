"""CLI entry point for ``python -m freightloom`` and ``spark-submit``."""

from freightloom.cli import main

if __name__ == "__main__":
    main()
