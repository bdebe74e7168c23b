"""Entry point for `python -m vitalake.llm` and for spark-submit."""

from vitalake.llm.cli import main

if __name__ == "__main__":
    main()
