"""Command-line entry point for the corpus operators."""

from lakestage.llm.cli import main

if __name__ == "__main__":
    main()
