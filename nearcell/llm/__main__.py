"""Corpus CLI entry point for `python -m nearcell.llm` and `spark-submit`."""

from nearcell.llm.cli import main

if __name__ == "__main__":
    main()
