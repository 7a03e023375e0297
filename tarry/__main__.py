"""CLI entry point for ``python -m tarry`` and ``spark-submit``."""

from tarry.cli import main

if __name__ == "__main__":
    main()
