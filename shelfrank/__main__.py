"""Command-line entry point; see ``shelfrank.cli``."""

from shelfrank.cli import main

if __name__ == "__main__":
    main()
