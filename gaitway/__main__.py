"""CLI entry point for ``python -m gaitway`` and ``spark-submit``."""

from gaitway.cli import main

if __name__ == "__main__":
    main()
