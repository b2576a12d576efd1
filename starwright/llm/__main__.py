"""Command-line entry point for the corpus queries."""

from starwright.cli import main

if __name__ == "__main__":
    main(packages=["llm"])
