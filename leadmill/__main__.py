"""Entry point for `python -m leadmill` and spark-submit."""

from leadmill.cli import main

if __name__ == "__main__":
    main()
