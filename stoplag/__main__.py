"""CLI entry point for ``python -m stoplag`` and ``spark-submit``."""

from stoplag.cli import main

if __name__ == "__main__":
    main()
