"""Entry point for ``python -m ballspark`` and for spark-submit."""

from ballspark.cli import main

if __name__ == "__main__":
    main()
