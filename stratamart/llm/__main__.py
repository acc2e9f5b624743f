"""Corpus CLI entry point for `python -m stratamart.llm` and spark-submit."""

from stratamart.llm.cli import main

if __name__ == "__main__":
    main()
