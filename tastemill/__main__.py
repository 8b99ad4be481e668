"""CLI entry point for `python -m tastemill`."""

from tastemill.cli import main

if __name__ == "__main__":
    main()
