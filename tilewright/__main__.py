"""Command-line entry point."""

from tilewright.cli import main

if __name__ == "__main__":
    main()
