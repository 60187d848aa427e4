"""Entry point for the corpus CLI. Run ``python -m reelspark.llm --help`` to list the commands."""

from reelspark.llm.cli import main

if __name__ == "__main__":
    main()
