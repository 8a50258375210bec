"""CLI entry point for ``python -m textwarden`` and ``spark-submit``."""

from textwarden.cli import main

if __name__ == "__main__":
    main()
