"""CLI entry point: ``python -m candlewick --help``."""

from candlewick.cli import main

if __name__ == "__main__":
    main()
