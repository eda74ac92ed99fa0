"""CLI entry point for `python -m dinecast` and spark-submit."""

from dinecast.cli import main

if __name__ == "__main__":
    main()
