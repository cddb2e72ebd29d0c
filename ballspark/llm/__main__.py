"""Entry point for ``python -m ballspark.llm`` and for spark-submit."""

from ballspark.llm.cli import main

if __name__ == "__main__":
    main()
