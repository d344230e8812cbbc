"""Corpus CLI entry point. Run with ``python -m obsflow.llm`` or pass this file to ``spark-submit``."""

from obsflow.llm.cli import main

if __name__ == "__main__":
    main()
